"""Compute a log's three reports in a single pass without materializing individual records."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logweir.functions.http import is_error
from logweir.functions.numbers import total
from logweir.operators import parsing, reports
from logweir.operators.checked_log import LineCounts, ParsedLog
from logweir.operators.reports import (
    DAY_AND_HOUR,
    DAY_AND_STATUS,
    REPORT_FIELDS,
    sum_columns,
    volume_aggregates,
)
from logweir.storage.scratch import materialize

# These grouping columns are null for valid records and put each malformed line in its own group.
_MALFORMED_LINE_COLUMNS = ("file_name", "line_number", "raw_line", "reason")


class AggregatedLog(ParsedLog):
    """A log that stores only malformed lines and aggregates: by file, date and status; by hour; and by resource.

    All three grouping sets are computed at once. The first aggregation also groups by host, so counting
    those groups gives exact distinct host counts. Accessing records requires a second pass over the text.
    """

    def __init__(self, lines: DataFrame):
        is_malformed = ~F.col("is_record")
        request_count = F.col("request_count")
        malformed_columns = {
            name: F.when(is_malformed, F.col(name)) for name in _MALFORMED_LINE_COLUMNS
        }
        validated_df = parsing.validate_lines(lines, REPORT_FIELDS)
        keyed_df = validated_df.withColumns(
            {**malformed_columns, "error_host": F.when(is_error(), F.col("host"))}
        )
        file_keys = ("file_id", *DAY_AND_STATUS, *_MALFORMED_LINE_COLUMNS)
        group_keys = (*file_keys, "log_hour", "resource_path")
        grouping_sets = [
            file_keys,
            (*DAY_AND_HOUR, "error_host"),
            ("resource_path", "host"),
        ]
        host_totals = keyed_df.groupingSets(
            grouping_sets, *group_keys, "host", "error_host"
        ).agg(*volume_aggregates())
        totals = host_totals.groupBy(*group_keys).agg(
            *sum_columns("request_count", "total_bytes"),
            F.count("host").alias("distinct_host_count"),
            F.count("error_host").alias("distinct_error_hosts"),
            total(F.when(F.isnotnull("error_host"), request_count)).alias(
                "error_count"
            ),
        )
        observation = Observation()
        parsed_count = total(F.when(F.isnotnull("status_code"), request_count)).alias(
            "parsed"
        )
        self._sums = materialize(
            totals.observe(
                observation, parsed_count, F.count("reason").alias("malformed")
            )
        )
        malformed_lines = self._having("reason").select(
            "file_id", *_MALFORMED_LINE_COLUMNS
        )
        super().__init__(
            lines,
            parsing.parse_records(lines),
            malformed_lines,
            LineCounts(**observation.get),
        )

    def records_per_file(self) -> DataFrame:
        return (
            self._having("status_code")
            .groupBy("file_id")
            .agg(F.sum("request_count").alias("count"))
        )

    def daily_traffic(self) -> DataFrame:
        return (
            self._having("status_code")
            .groupBy(*DAY_AND_STATUS)
            .agg(*sum_columns("request_count", "total_bytes"))
        )

    def top_resources(self) -> DataFrame:
        columns = (
            "resource_path",
            "request_count",
            "total_bytes",
            "distinct_host_count",
        )
        return reports.top_by_request_count(
            self._having("resource_path").select(*columns), "resource_path"
        )

    def hourly_traffic(self) -> DataFrame:
        """Return the hourly error report, including hours with no errors."""
        return reports.with_error_rate(
            self._having("log_hour").withColumnRenamed(
                "request_count", "total_requests"
            )
        )

    def _having(self, column: str) -> DataFrame:
        return self._sums.where(F.isnotnull(column))
