"""Storage for the six run tables, plus a seventh table for rejected report rows."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logweir.operators.run_history import RunTables, find_runs
from logweir.operators.skew import salted_join
from logweir.operators.table_rows import conform_to_table_schema, offered_rows
from logweir.report_kinds import Report
from logweir.schemas import RUN_TABLE_SCHEMAS
from logweir.session import run_concurrently, create_literal_df
from logweir.storage.files import SharedPath
from logweir.storage.scratch import ScratchTable
from logweir.storage.table import Table

logger = logging.getLogger(__name__)

_REJECTED_ROWS_SCHEMA = (
    "run_id string, query_name string, refusal string, offered_row string"
)
_MAX_ID_NAME = "_highest_id"


class ResultStore:
    """Storage for run results. A run's ``etl_runs`` row is written last and marks the run as complete."""

    def __init__(self, path: SharedPath):
        self.spark = path.spark
        self.tables = {
            name: Table(path / name, schema)
            for name, schema in RUN_TABLE_SCHEMAS.items()
        }
        self.set_aside = Table(path / "set_aside", _REJECTED_ROWS_SCHEMA)

    def every_table(self) -> list[Table]:
        """Return all seven tables, with ``etl_runs`` first."""
        return [*self.tables.values(), self.set_aside]

    def read(self, table_name: str) -> DataFrame:
        return self.tables[table_name].read()

    def read_all(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self.tables.items()}

    def create(self) -> dict[str, str]:
        """Create any missing run tables and return each table's status: ``created``, ``present`` or ``failed``."""

        def try_create(table_name: str) -> str:
            try:
                return "created" if self.tables[table_name].create() else "present"
            except (OSError, PySparkException, Py4JJavaError) as error:
                logger.error("could not create %s: %s", table_name, error)
                return "failed"

        statuses = dict(
            zip(
                self.tables,
                run_concurrently(
                    self.spark, *(partial(try_create, name) for name in self.tables)
                ),
            )
        )
        logger.info("run tables: %s", statuses)
        return statuses

    def validate(self) -> DataFrame:
        """Check each table's files for the required columns, ignoring case, order and extra columns."""

        def validate_table(table_name: str) -> tuple:
            table = self.tables[table_name]
            if not table.exists():
                return table_name, False, [], False
            stored_columns = {
                column.lower()
                for column in self.spark.read.parquet(table.location().uri).columns
            }
            missing_columns = sorted(set(table.schema.fieldNames()) - stored_columns)
            return table_name, True, missing_columns, not missing_columns

        results = run_concurrently(
            self.spark, *(partial(validate_table, name) for name in self.tables)
        )
        schema = "table_name string, table_exists boolean, missing_columns array<string>, passed boolean"
        return create_literal_df(self.spark, results, schema)

    def import_history(self, history: RunTables, commit_name: str = "history") -> None:
        """Import rows from other run tables unchanged, once per ``commit_name``."""

        def import_table(table_name: str, df: DataFrame) -> None:
            if "id" in RUN_TABLE_SCHEMAS[table_name].names:
                self._append_with_ids(table_name, df, commit_name)
            else:
                self.tables[table_name].append(df, commit_name)

        run_concurrently(
            self.spark,
            *(
                partial(import_table, table_name, df)
                for table_name, df in history.items()
            ),
        )

    def append(
        self, table_name: str, df: DataFrame, commit_name: str | None = None
    ) -> int:
        """Append rows with new IDs, which are greater than all previous IDs but not consecutive."""
        new_id = F.monotonically_increasing_id() + self._highest_id(table_name) + 1
        return self._append_with_ids(
            table_name, df.withColumn("id", new_id), commit_name
        )

    def save_report(
        self, report: Report, df: DataFrame, commit_name: str | None = None
    ) -> int:
        """Append the report rows that conform to the table schema and return the number written.

        ``df`` must include ``run_id`` and ``backend``. Rejected rows are saved with a reason, once per run and report.
        """
        if commit_name and self.tables[report.table].has_commit(commit_name):
            return 0
        is_valid = F.isnull("refusal")
        observation = Observation()
        with ScratchTable(
            conform_to_table_schema(df, report).observe(
                observation, F.count_if(~is_valid).alias("refused")
            )
        ) as conformed_df:
            if observation.get["refused"]:
                self._set_aside(conformed_df.where(~is_valid), report, commit_name)
            return self.append(report.table, conformed_df.where(is_valid), commit_name)

    def set_aside_rows(self, run_id: str) -> DataFrame:
        """Return a run's rejected report rows with their original values and the rejection ``reason``."""
        return offered_rows(find_runs(self.set_aside.read(), run_id))

    def save_run(
        self, run_id: str, run_df: DataFrame, commit_name: str | None = None
    ) -> None:
        """Append a run to ``etl_runs``. Repeating ``commit_name`` is a no-op; otherwise a duplicate run ID raises."""
        if not (commit_name and self.tables["etl_runs"].has_commit(commit_name)):
            self.refuse_known_run(run_id)
            self.tables["etl_runs"].append(run_df, commit_name)

    def refuse_known_run(self, run_id: str) -> None:
        """Raise ``ValueError`` if a run with this ID was already saved, even if it has since been deleted."""
        runs_table = self.tables["etl_runs"]
        if runs_table.has_commit(run_id) or (
            runs_table.exists() and not find_runs(runs_table.read(), run_id).isEmpty()
        ):
            raise ValueError(f"run {run_id} is saved already")

    def delete_runs(self, runs_df: DataFrame) -> None:
        """Delete the runs with the given ``run_id`` values from all tables.

        ``etl_runs`` is updated last, so an interrupted delete can be retried with the same selection of runs.
        Tables with no matching rows are not rewritten.
        """

        def delete_from(table: Table) -> None:
            df = table.read()
            if not df.select("run_id").distinct().join(run_ids_df, "run_id").isEmpty():
                table.replace(
                    salted_join(df, run_ids_df, "run_id", "left_anti"),
                    keep_commit_names=True,
                )

        runs_table, *child_tables = self.every_table()
        with ScratchTable(runs_df.select("run_id")) as run_ids_df:
            run_concurrently(
                self.spark, *(partial(delete_from, table) for table in child_tables)
            )
            delete_from(runs_table)

    def delete_run(self, run_id: str) -> None:
        self.delete_runs(create_literal_df(self.spark, [(run_id,)], "run_id string"))

    def delete_runs_older_than(self, days: int) -> None:
        """Delete runs that started more than ``days`` * 24 hours before the latest run started."""
        runs_df = self.read("etl_runs")
        cutoff = runs_df.agg(
            F.max("started_at") - F.make_dt_interval(F.lit(days))
        ).scalar()
        self.delete_runs(runs_df.where(F.col("started_at") < cutoff))

    def truncate(self) -> None:
        """Truncate all tables, keeping their schemas. ``etl_runs`` is cleared first, which hides all runs at once."""
        for table in self.every_table():
            table.clear()

    def compact(self) -> None:
        """Compact the small files that accumulate over many runs."""
        run_concurrently(
            self.spark, *(table.compact_if_fragmented for table in self.every_table())
        )

    def _set_aside(
        self, rejected_df: DataFrame, report: Report, commit_name: str | None
    ) -> None:
        if not commit_name:
            rejected_df = rejected_df.join(
                self.set_aside.read(), ["run_id", "query_name"], "left_anti"
            )
        if row_count := self.set_aside.append(
            rejected_df, commit_name and f"{commit_name}-{report.name}"
        ):
            logger.warning(
                "set aside %d rows that %s cannot hold", row_count, report.table
            )

    def _highest_id(self, table_name: str) -> int:
        """Return the ID high-water mark, which is kept in a sidecar file so that appends avoid a table scan."""
        max_id_file = self.tables[table_name].path / _MAX_ID_NAME
        if max_id_file.exists():
            return int(max_id_file.read_text())
        return (
            self.read(table_name).agg(F.zeroifnull(F.max("id"))).first()[0]
            if self.tables[table_name].exists()
            else 0
        )

    def _append_with_ids(
        self, table_name: str, df: DataFrame, commit_name: str | None
    ) -> int:
        """Append rows, saving the high-water mark before the commit so a crash in between only leaves an ID gap."""
        table = self.tables[table_name]
        observation = Observation()
        if commit_name and table.has_commit(commit_name):
            return 0
        with table.appending(commit_name) as staging_dir:
            if row_count := table.write(
                df.observe(observation, F.max("id").alias("id")), staging_dir
            ):
                (table.path / _MAX_ID_NAME).write_text(
                    str(max(self._highest_id(table_name), observation.get["id"] or 0))
                )
            else:
                staging_dir.remove()
        return row_count
