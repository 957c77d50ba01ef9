"""Streaming jobs that incrementally maintain the three reports and the error alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import DAY
from logweir.functions.http import is_error
from logweir.operators import reports
from logweir.operators.parsing import parse_records, with_epoch_second
from logweir.operators.reports import DAY_AND_HOUR, DAY_AND_STATUS
from logweir.session import create_literal_df
from logweir.storage.files import SharedPath
from logweir.storage.keyed_table import KeyedTable, month_partition
from logweir.storage.scratch import ScratchTable
from logweir.storage.table import Table
from logweir.streaming.job import (
    LINES_INPUT,
    RECORDS_INPUT,
    StreamJob,
    get_commit_name,
    compute_running_totals,
)


class DailyTraffic(StreamJob):
    """Aggregates requests and bytes per date and status from raw log lines.

    The sums are additive, so each micro-batch appends its partial sums without reading earlier results.
    """

    input = LINES_INPUT
    output_mode = "append"

    def __init__(self, folder: SharedPath):
        schema = (
            "log_date string, status_code int, request_count bigint, total_bytes bigint"
        )
        super().__init__(folder, Table(folder / "daily_traffic", schema, names_kept=1))

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        self.sink.append(
            reports.daily_traffic(parse_records(batch_df)),
            get_commit_name(batch_number),
        )

    def condense(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*DAY_AND_STATUS).agg(
            *reports.sum_columns("request_count", "total_bytes")
        )

    def result(self) -> DataFrame:
        return self.condense(self.sink.read())


def _aggregate_totals_and_hosts(
    stream: DataFrame, keys: Sequence[str], host: Column, *measures: Column
) -> DataFrame:
    """Compute running totals with one state row per group and one per (group, host) pair.

    The per-host rows are needed because streaming aggregations do not support exact distinct counts.
    """
    members = F.array_distinct(F.array(F.lit(None), host))
    return compute_running_totals(
        stream.withColumn("member", F.explode(members)), [*keys, "member"], *measures
    )


def _get_updated_groups(
    batch_df: DataFrame, keys: Sequence[str], new_hosts_col: str
) -> DataFrame:
    """Return the groups updated by ``_aggregate_totals_and_hosts``, with their totals and new host counts."""
    is_group_total = F.isnull("member")
    measures = batch_df.drop(*keys, "member", "is_new").columns
    return batch_df.groupBy(*keys).agg(
        *(
            F.max(F.when(is_group_total, F.col(measure))).alias(measure)
            for measure in measures
        ),
        F.count_if(~is_group_total & F.col("is_new")).alias(new_hosts_col),
    )


class TopResources(StreamJob):
    """Maintains the top N resources by request count. All resources are tracked, since any may enter the top N later.

    Request and byte totals are kept in Spark's state. Each micro-batch appends its new host count per resource,
    and those counts are only read back when a resource enters the top N.
    """

    input = RECORDS_INPUT

    _LISTED = "resource_path string, position int, request_count bigint, total_bytes bigint, distinct_host_count bigint"

    def __init__(self, folder: SharedPath):
        super().__init__(
            folder,
            Table(
                folder / "new_hosts", "resource_path string, hosts bigint", names_kept=1
            ),
        )
        self._top = KeyedTable(
            folder / "top_resources", self._LISTED, ["position"], part=F.lit(0)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _aggregate_totals_and_hosts(
            stream, ["resource_path"], F.col("host"), *reports.volume_aggregates()
        )

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        commit_name = get_commit_name(batch_number)
        with ScratchTable(
            _get_updated_groups(batch_df, ["resource_path"], "hosts")
        ) as updated:
            self.sink.append(
                updated.where("hosts > 0").sortWithinPartitions("resource_path"),
                commit_name,
            )
            updated_top = {
                row.resource_path: row
                for row in reports.top_by_request_count(
                    updated, "resource_path"
                ).collect()
            }
        # Counts only increase, so the only candidates are the previous top N and the top N of the updated resources.
        previous_top = {row.resource_path: row for row in self._top.read().collect()}
        candidates = previous_top | updated_top
        top_paths = sorted(
            candidates, key=lambda path: (-candidates[path].request_count, path)
        )[: reports.TOP_COUNT]
        host_counts = {
            path: row.distinct_host_count for path, row in previous_top.items()
        }
        host_counts |= {
            path: host_counts[path] + updated_top[path].hosts
            for path in previous_top.keys() & updated_top.keys()
        }
        if new_paths := [path for path in top_paths if path not in previous_top]:
            host_counts |= self.condense(
                self.sink.read().where(F.col("resource_path").isin(new_paths))
            ).collect()
        rows = [
            (
                path,
                position,
                candidates[path].request_count,
                candidates[path].total_bytes,
                host_counts[path],
            )
            for position, path in enumerate(top_paths, start=1)
        ]
        self._top.upsert(
            create_literal_df(self.folder.spark, rows, self._LISTED), commit_name
        )

    def condense(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("resource_path")
            .agg(*reports.sum_columns("hosts"))
            .sortWithinPartitions("resource_path")
        )

    def result(self) -> DataFrame:
        return self._top.read().orderBy("position")


class HourlyErrors(StreamJob):
    """Maintains the hourly error report. A late record updates its hour, no matter how late it arrives."""

    input = RECORDS_INPUT

    def __init__(self, folder: SharedPath):
        schema = (
            "log_date string, log_hour int, error_count bigint, total_requests bigint, error_rate double, "
            "distinct_error_hosts bigint"
        )
        super().__init__(
            folder,
            KeyedTable(
                folder / "hourly_errors", schema, DAY_AND_HOUR, month_partition()
            ),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        errors = F.count_if(is_error()).alias("error_count")
        requests = F.count("*").alias("total_requests")
        return _aggregate_totals_and_hosts(
            stream, DAY_AND_HOUR, F.when(is_error(), F.col("host")), errors, requests
        )

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        updated = _get_updated_groups(
            batch_df, DAY_AND_HOUR, "distinct_error_hosts"
        ).where(F.col("error_count") > 0)
        with ScratchTable(updated) as updated_hours:
            totals = self.sink.added_to_stored(updated_hours, ["distinct_error_hosts"])
            self.sink.upsert(
                reports.with_error_rate(totals), get_commit_name(batch_number)
            )


class ErrorAlerts(StreamJob):
    """Alerts on one-hour sliding windows with an error rate of at least ``1 / max_requests_per_error``.

    A window starts every UTC quarter hour. An alert is deleted when later records bring its window's
    error rate below the threshold.
    """

    input = RECORDS_INPUT

    def __init__(
        self, folder: SharedPath, min_errors: int = 5, max_requests_per_error: int = 5
    ):
        schema = "window_start timestamp, error_count bigint, total_requests bigint, error_rate double"
        month = F.floor(F.unix_seconds("window_start") / (30 * DAY))
        super().__init__(
            folder, KeyedTable(folder / "error_alerts", schema, ["window_start"], month)
        )
        self._min_errors = min_errors
        self._one_in = max_requests_per_error

    def transform(self, stream: DataFrame) -> DataFrame:
        windows = with_epoch_second(stream).groupBy(
            F.window(F.timestamp_seconds("second"), "1 hour", "15 minutes")
        )
        counts = windows.agg(
            F.count_if(is_error()).alias("error_count"),
            F.count("*").alias("total_requests"),
        )
        # Counts only increase, so a window below the minimum error count has no earlier alert to delete.
        return counts.where(F.col("error_count") >= self._min_errors)

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        errors = F.col("error_count")
        requests = F.col("total_requests")
        windows = batch_df.withColumns(
            {"window_start": F.col("window.start"), "error_rate": errors / requests}
        )
        self.sink.upsert(
            windows,
            get_commit_name(batch_number),
            delete=errors * self._one_in < requests,
        )
