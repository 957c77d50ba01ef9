"""JDBC export of the run tables to a relational database, for dashboards and other SQL clients."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.run_history import RunTables, filter_completed_runs
from logweir.schemas import RUN_TABLE_SCHEMAS
from logweir.storage.scratch import ScratchTable


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database, limited to ``connections`` concurrent connections. The driver must be on Spark's classpath."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str) -> DataFrame:
        """Read a run table, range-partitioned by ``id`` if it has that column."""
        options = {"url": self.url, **self.properties}
        if "id" in RUN_TABLE_SCHEMAS[table].names:
            bounds_query = f"SELECT min(id) AS lowest, max(id) AS highest FROM {table}"
            min_id, max_id = self.spark.read.load(
                format="jdbc", query=bounds_query, **options
            ).first()
            partition_options = {
                "lowerBound": min_id or 0,
                "upperBound": max_id or 0,
                "numPartitions": self.connections,
            }
            options |= {"partitionColumn": "id", **partition_options}
        return self.spark.read.load(format="jdbc", dbtable=table, **options)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        df.write.option("numPartitions", self.connections).jdbc(
            self.url, table, "append", dict(self.properties)
        )


def publish_runs(run_tables: RunTables, database: JdbcDatabase) -> dict[str, int]:
    """Insert rows of completed runs that are missing from the database and return the insert count per table.

    ``etl_runs`` is written first to satisfy foreign keys. Rerunning completes an interrupted publish.
    """
    inserted_counts = {}
    for table, schema in RUN_TABLE_SCHEMAS.items():
        source_df = filter_completed_runs(
            run_tables[table], run_tables["etl_runs"]
        ).select(*schema.names)
        database.append(table, source_df.limit(0))
        join_keys = [column for column in ("id", "run_id") if column in schema.names]
        with ScratchTable(
            source_df.join(database.read(table), join_keys, "left_anti")
        ) as missing_df:
            database.append(table, missing_df)
            inserted_counts[table] = missing_df.count()
    return inserted_counts
