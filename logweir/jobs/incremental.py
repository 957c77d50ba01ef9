"""Persisted aggregates, updated incrementally from new loads or runs without rescanning historical records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.operators.reports import (
    DAY_AND_STATUS,
    daily_traffic,
    sum_columns,
    volume_aggregates,
)
from logweir.operators.skew import salted_join
from logweir.storage.files import SharedPath
from logweir.storage.keyed_table import KeyedTable, month_partition
from logweir.storage.scratch import ScratchTable
from logweir.storage.table import Table

_VOLUME_COLUMNS = ("request_count", "total_bytes")


class DailyTrafficTotals:
    """Request and byte totals per date and status across all loads. Each load ID is committed with its counts."""

    def __init__(self, path: SharedPath):
        schema = (
            "log_date string, status_code int, request_count bigint, total_bytes bigint, "
            "last_load string, was_stored boolean"
        )
        self._table = KeyedTable(path, schema, DAY_AND_STATUS, month_partition())

    def merge(self, load_id: str, records_df: DataFrame) -> bool:
        """Merge a load and return True, or return False if ``load_id`` is already committed."""
        if self._table.has_commit(load_id):
            return False
        with ScratchTable(
            daily_traffic(records_df).withColumn("last_load", F.lit(load_id))
        ) as load_df:
            self._table.upsert(
                self._table.added_to_stored(load_df, _VOLUME_COLUMNS), load_id
            )
        return True

    def read(self, latest_load_id: str) -> DataFrame:
        """Return the totals with the latest load's merge action: ``kept``, ``inserted`` or ``updated``."""
        is_unchanged = F.col("last_load") != latest_load_id
        action = (
            F.when(is_unchanged, "kept")
            .when(F.col("was_stored"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            *DAY_AND_STATUS, *_VOLUME_COLUMNS, action.alias("merge_action")
        )


class ResourceTotals:
    """Request totals, byte totals and exact distinct host counts per resource across all loads.

    Exact distinct counts require every (resource, host) pair, so the pairs are stored in a separate
    table. They are written first and tagged with their load ID, so a load that fails between the two
    writes can be completed by retrying it.
    """

    def __init__(self, path: SharedPath):
        schema = (
            "resource_path string, request_count bigint, total_bytes bigint, distinct_host_count bigint, "
            "new_host_count bigint, last_load string"
        )
        self._totals = KeyedTable(path / "totals", schema, ["resource_path"])
        self._pairs = Table(
            path / "hosts", "resource_path string, host string, first_load string"
        )

    def merge(self, load_id: str, records_df: DataFrame) -> bool:
        """Merge a load and return True, or return False if ``load_id`` is already committed."""
        if self._totals.has_commit(load_id):
            return False
        join_keys = ["resource_path", "host"]
        current_load = F.lit(load_id)
        joined_df = (
            records_df.groupBy(*join_keys)
            .agg(*volume_aggregates())
            .join(self._pairs.read(), join_keys, "left")
        )
        with ScratchTable(
            joined_df.withColumn("first_load", F.coalesce("first_load", current_load))
        ) as pairs_df:
            is_new = F.col("first_load") == current_load
            self._pairs.append(pairs_df.where(is_new), load_id)
            load_df = pairs_df.groupBy("resource_path").agg(
                *sum_columns(*_VOLUME_COLUMNS),
                F.count_if(is_new).alias("distinct_host_count"),
                F.count_if(is_new).alias("new_host_count"),
                current_load.alias("last_load"),
            )
            self._totals.upsert(
                self._totals.added_to_stored(
                    load_df, [*_VOLUME_COLUMNS, "distinct_host_count"]
                ),
                load_id,
            )
        self._pairs.compact_if_fragmented()
        return True

    def read(self, latest_load_id: str) -> DataFrame:
        """Return the totals with the number of hosts that first requested each resource in the latest load."""
        new_hosts = F.when(
            F.col("last_load") == latest_load_id, F.col("new_host_count")
        ).otherwise(0)
        return (
            self._totals.read()
            .withColumn("new_host_count", new_hosts)
            .drop("last_load")
        )


class CurrentDailyTraffic:
    """Daily traffic from the latest run covering each backend and date.

    Applying runs is idempotent and order-independent.
    """

    def __init__(self, path: SharedPath):
        schema = (
            "backend string, log_date date, status_code int, run_id string, request_count bigint, "
            "total_bytes bigint, started_at timestamp_ntz, id bigint"
        )
        self._table = Table(path, schema)

    def apply(self, runs_df: DataFrame, traffic_df: DataFrame) -> None:
        """Merge the ``run_daily_traffic`` rows of the runs in ``runs_df`` into the table."""
        incoming_df = salted_join(traffic_df.drop("backend"), runs_df, "run_id").select(
            *self._table.schema.names
        )
        # Deduplicate to the latest row per status first, so each date has at most one row per status.
        by_status = (
            self._table.read()
            .unionByName(incoming_df)
            .groupBy("backend", *DAY_AND_STATUS)
        )
        latest_run_then_lowest_id = F.struct(
            "started_at", "run_id", F.bitwise_not("id"), "id", *_VOLUME_COLUMNS
        )
        latest_df = by_status.agg(F.max(latest_run_then_lowest_id).alias("row"))
        run = F.struct("row.started_at", "row.run_id")
        flagged_df = latest_df.withColumn(
            "is_current",
            run == F.max(run).over(Window.partitionBy("backend", "log_date")),
        )
        self._table.replace(
            flagged_df.where("is_current").select("backend", *DAY_AND_STATUS, "row.*")
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("started_at", "id")
