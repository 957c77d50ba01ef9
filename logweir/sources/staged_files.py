"""Read and write staged batches: headerless UTF-8 files of tab-separated records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import integer_divide
from logweir.operators.batches import with_span_column
from logweir.operators.line_blocks import BLOCK
from logweir.operators.ordering import (
    SUM,
    with_global_row_number,
    with_preceding_aggregates,
)
from logweir.operators.parsing import INPUT_ORDER
from logweir.operators.staged import format_staged_line
from logweir.sources.log_input import END, START, Position, between
from logweir.storage.files import SharedPath
from logweir.storage.scratch import ScratchTable, materialize

LINES_PER_FILE = 1_000_000
SPANS_PER_PASS = 500_000


def write_batch_files(
    records_df: DataFrame,
    spans_df: DataFrame,
    folder: SharedPath,
    lines_per_file: int = LINES_PER_FILE,
    spans_per_pass: int = SPANS_PER_PASS,
) -> None:
    """Writes each batch in input order to a folder of its own, ``batch=batch_000001`` and so on, in a new folder.

    There ``part=000000``, ``part=000001`` and so on each hold a file of about ``lines_per_file`` lines, so the
    batch of one huge log file is not the work of one task. Records are shuffled once, to their files. The spans
    that name those files are broadcast, a bounded number per pass.
    """
    if folder.exists():
        raise FileExistsError(folder.uri)
    part_number = integer_divide(F.col("earlier_in_batch"), lines_per_file)
    file_key = F.struct("batch_id", part_number.alias("part")).alias("file")
    # Formatting numbers is slow, so do it once per span rather than once per record.
    path = F.format_string("batch_%06d/%06d", "batch_id", part_number).alias("path")
    partition_columns = {
        "batch": F.substring_index("path", "/", 1),
        "part": F.substring_index("path", "/", -1),
    }
    with ScratchTable(
        spans_df.select(*BLOCK, "first_line", "last_line", file_key, path)
    ) as span_paths_df:
        boundaries = _get_pass_boundaries(span_paths_df, spans_per_pass)
        for after, through in zip([START, *boundaries], [*boundaries, END]):
            lines_df = between(records_df, after, through).select(
                *INPUT_ORDER, format_staged_line().alias("line_text")
            )
            pass_spans_df = between(
                span_paths_df.withColumn("line_number", F.col("last_line")),
                after,
                through,
            ).drop("line_number")
            output_df = with_span_column(
                lines_df, F.broadcast(pass_spans_df), "path"
            ).withColumns(partition_columns)
            sorted_df = output_df.repartition(*partition_columns).sortWithinPartitions(
                *partition_columns, *INPUT_ORDER
            )
            sorted_df.select(*partition_columns, "line_text").write.mode(
                "append"
            ).partitionBy(*partition_columns).text(folder.uri)


def _get_pass_boundaries(spans_df: DataFrame, spans_per_pass: int) -> list[Position]:
    """Return pass boundaries about ``spans_per_pass`` spans apart, aligned to the ends of output files."""
    if spans_df.count() <= spans_per_pass:
        return []
    files_df = spans_df.groupBy("file").agg(
        F.count("*").alias("spans"),
        F.max(F.struct("file_id", "last_line")).alias("end"),
    )
    start_pass, end_pass = (
        integer_divide(F.col("before") + offset, spans_per_pass)
        for offset in (0, F.col("spans"))
    )
    boundary_files_df = with_preceding_aggregates(
        files_df, ["file"], SUM, {"before": "spans"}
    ).where(start_pass < end_pass)
    return sorted(map(Position._make, boundary_files_df.select("end.*").collect()))


def read_batch_lines(folder: SharedPath) -> DataFrame:
    """Read ``write_batch_files`` output as ``batch_file_id`` and ``line_text``, avoiding the cost of line numbering."""
    batch_file_id = _extract_batch_number(F.col("_metadata.file_path")).alias(
        "batch_file_id"
    )
    return _scan_text_files(folder).select(
        batch_file_id, F.col("value").alias("line_text")
    )


def read_batch_files(folder: SharedPath) -> DataFrame:
    """Recursively read all files in a folder as ``batch_file_id``, ``line_number`` and ``line_text``.

    Files with ``batch_<number>`` in their relative path use that number as their ID, and lines are numbered
    consecutively across a batch's files in path order. Every other file gets a unique ID above the highest batch ID.
    """
    split_keys = ("path", "split_start")
    row_id = F.monotonically_increasing_id().alias("row")
    raw_df = _scan_text_files(folder).select(
        "_metadata.file_path", "_metadata.file_block_start", row_id, "value"
    )
    lines_df = materialize(raw_df.toDF(*split_keys, "row", "line_text"))
    depth = folder.qualified().rstrip("/").replace(":///", ":/").count("/") + 1
    relative_path = F.element_at(
        F.split(F.replace("path", F.lit(":///"), F.lit(":/")), "/", depth + 1), -1
    )
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.min("row").alias("first_row")
    )
    splits_df = materialize(
        split_stats_df.withColumn("batch", _extract_batch_number(relative_path))
    )

    unbatched_files_df = with_global_row_number(
        splits_df.where(F.isnull("batch")).select("path").distinct(), ["path"], "place"
    )
    fallback_id = F.col("place") + F.zeroifnull(splits_df.agg(F.max("batch")).scalar())
    splits_with_id_df = splits_df.join(unbatched_files_df, "path", "left").withColumn(
        "batch_file_id", F.coalesce("batch", fallback_id)
    )
    offsets_df = materialize(
        with_preceding_aggregates(
            splits_with_id_df, split_keys, SUM, {"before": "lines"}, ["batch_file_id"]
        )
    )
    line_number = (F.col("before") + F.col("row") - F.col("first_row") + 1).alias(
        "line_number"
    )
    return lines_df.join(offsets_df, list(split_keys)).select(
        "batch_file_id", line_number, "line_text"
    )


def _scan_text_files(folder: SharedPath) -> DataFrame:
    return folder.spark.read.text(folder.uri, recursiveFileLookup=True)


def _extract_batch_number(path: Column) -> Column:
    """Extract the number from the last ``batch_<number>`` in a path, or null if there is none."""
    number = F.substring_index(
        F.substring_index(F.substring_index(path, "batch_", -1), "/", 1), ".", 1
    )
    return F.when(path.contains("batch_"), number.try_cast("long"))
