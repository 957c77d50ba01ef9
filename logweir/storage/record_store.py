"""Parsed records in Parquet, partitioned by date to allow partition pruning.

A log is parsed once and shuffled once during ingestion. A load's auxiliary data is stored in ``_side`` folders,
which record readers skip: its malformed lines, a receipt, and the line spans that map records to batches.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from logweir.operators.batches import with_span_column
from logweir.operators.checked_log import LineCounts, ParsedLog, line_count_aggregates
from logweir.operators.parsing import INPUT_ORDER, validate_lines, parse_records
from logweir.schemas import RECORD_SCHEMA, RECORD_FIELDS, optional_fields
from logweir.session import create_literal_df
from logweir.storage.files import SharedPath
from logweir.storage.table import Table, get_commit_folder

logger = logging.getLogger(__name__)

_LINEAGE_FIELDS = optional_fields(
    record_id=LongType(),
    file_id=LongType(),
    line_number=LongType(),
    attempt=IntegerType(),
)
_MALFORMED_SCHEMA = "file_id bigint, file_name string, line_number bigint, raw_line string, reason string"
_SPANS_SCHEMA = "file_id bigint, line_block bigint, first_line bigint, last_line bigint, batch_id bigint"
_NULL_DATE_PARTITION = "log_date=__HIVE_DEFAULT_PARTITION__"

# Up to this many partitions, Spark writes shuffle output directly to disk. Above it, each task buffers and sorts rows.
_MAX_UNSORTED_PARTITIONS = 200


class RecordStore(Table):
    """A table of the nine record fields, plus whichever lineage columns the load provides."""

    def __init__(self, path: SharedPath, names_kept: int | None = None):
        super().__init__(
            path,
            StructType(_LINEAGE_FIELDS + RECORD_SCHEMA.fields),
            partition_by=["log_date"],
            names_kept=names_kept,
        )

    def load(self, lines_df: DataFrame) -> LineCounts:
        """Overwrite the store with a log's records. Malformed lines are counted and dropped."""
        parsed_count = self.replace(parse_records(lines_df))
        counts = LineCounts(parsed_count, lines_df.count() - parsed_count)
        logger.info("stored %d records and left out %d malformed lines", *counts)
        return counts

    def append_lines(
        self,
        lines_df: DataFrame,
        commit_name: str,
        build_receipt: Callable[[LineCounts], str],
    ) -> None:
        """Append a log's records and malformed lines, along with a receipt built from the resulting line counts.

        All three are committed atomically, once per ``commit_name``.
        """
        if self.has_commit(commit_name):
            return
        observation = Observation()
        validated_df = _rebalance_by_date(
            validate_lines(lines_df, RECORD_FIELDS)
        ).observe(observation, *line_count_aggregates())
        with self.appending(commit_name) as staging_dir:
            validated_df.write.mode("append").partitionBy("log_date").parquet(
                staging_dir.uri
            )
            if (staging_dir / _NULL_DATE_PARTITION).exists():
                staging_dir.part(_NULL_DATE_PARTITION).move_to(
                    staging_dir / "_side/malformed"
                )
            (staging_dir / "_side/receipt").write_text(
                build_receipt(LineCounts(**observation.get))
            )

    @contextmanager
    def appending_records(
        self, lines_df: DataFrame, commit_name: str
    ) -> Iterator[tuple[int, DataFrame]]:
        """Stage a log and commit only its records, once per ``commit_name``, unless the ``with`` block raises.

        Yields the total line count and a DataFrame of malformed lines, which is readable only inside the block.
        """
        observation = Observation()
        file_name = F.when(~F.col("is_record"), F.col("file_name")).alias("file_name")
        validated_df = validate_lines(lines_df, RECORD_FIELDS).select(
            *(F.col(key).cast("long") for key in INPUT_ORDER),
            *RECORD_FIELDS,
            file_name,
            "raw_line",
            "reason"
        )
        writer = (
            _rebalance_by_date(validated_df)
            .observe(observation, F.count("*").alias("lines"))
            .write.mode("append")
        )
        with self.appending(commit_name) as staging_dir:
            writer.partitionBy("log_date").parquet(staging_dir.uri)
            null_partition = staging_dir.part(_NULL_DATE_PARTITION)
            yield observation.get["lines"], self._read_existing(
                [null_partition], _MALFORMED_SCHEMA
            ).where("reason is not null")
            null_partition.remove()
            if self.has_commit(commit_name) or not any(
                name.startswith("log_date=") for name in staging_dir.names()
            ):
                staging_dir.remove()

    def receipt(self, commit_name: str) -> str:
        """Return the receipt that ``append_lines`` wrote for the given commit."""
        return (
            self.location() / get_commit_folder(commit_name) / "_side/receipt"
        ).read_text()

    def log(self, counts: LineCounts) -> ParsedLog:
        """Return all records and malformed lines stored by ``append_lines``."""
        records_df = self.read()
        malformed_df = self._side("malformed", _MALFORMED_SCHEMA, self.commit_folders())
        return ParsedLog(
            records_df.select(*INPUT_ORDER).union(malformed_df.select(*INPUT_ORDER)),
            records_df,
            malformed_df,
            counts,
        )

    def has_spans(self) -> bool:
        """Return whether batch spans have been saved for the stored records."""
        return self.has_commit("batches")

    def save_spans(self, spans_df: DataFrame) -> None:
        """Save each batch's line spans, which is much cheaper than writing a batch ID on every record."""
        if not self.has_spans():
            with self.appending("batches") as staging_dir:
                spans_df.to(StructType.fromDDL(_SPANS_SCHEMA)).write.parquet(
                    (staging_dir / "_side/spans").uri
                )

    def read_with_batches(self) -> DataFrame:
        """Read the records with their ``batch_id``, which is null outside the saved spans and after a table rewrite."""
        spans_df = self._side("spans", _SPANS_SCHEMA, [get_commit_folder("batches")])
        return with_span_column(self.read(), spans_df, "batch_id", "left")

    def _side(self, dataset: str, schema: str, commits: list[str]) -> DataFrame:
        location = self.location()
        return self._read_existing(
            [location / commit / "_side" / dataset for commit in commits], schema
        )

    def _read_existing(self, paths: list[SharedPath], schema: str) -> DataFrame:
        existing_uris = [path.uri for path in paths if path.exists()]
        if not existing_uris:
            return create_literal_df(self.path.spark, [], schema).limit(0)
        return self.path.spark.read.schema(schema).parquet(
            *existing_uris, recursiveFileLookup=True
        )

    def write(self, df: DataFrame, folder: SharedPath) -> int:
        missing_lineage = {
            field.name: F.lit(None)
            for field in _LINEAGE_FIELDS
            if field.name not in df.columns
        }
        return super().write(
            _rebalance_by_date(df.withColumns(missing_lineage)), folder
        )


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date to produce well-sized files and spread skewed dates across tasks.

    Spark also splits large partitions, so the partition count does not cap write parallelism.
    """
    num_partitions = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_UNSORTED_PARTITIONS,
    )
    return df.hint("rebalance", num_partitions, "log_date")
