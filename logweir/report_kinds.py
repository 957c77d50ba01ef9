"""Definitions of the three reports: their names, columns and run tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common schema for combining rows from different reports in one DataFrame.
COMMON_COLUMNS = {
    "log_date": "string",
    "log_hour": "int",
    "status_code": "int",
    "resource_path": "string",
    "request_count": "bigint",
    "total_bytes": "bigint",
    "error_count": "bigint",
    "error_rate": "double",
    "host_count": "bigint",
}

# Maps column aliases used by reports and run tables to their names in the common schema.
_COMMON_NAME = {
    "distinct_hosts": "host_count",
    "distinct_host_count": "host_count",
    "distinct_error_hosts": "host_count",
    "error_request_count": "error_count",
    "total_requests": "request_count",
    "total_request_count": "request_count",
}


@dataclass(frozen=True)
class Report:
    """A report definition, with ``name`` stored as ``query_name``.

    The first ``key_length`` entries of ``table_columns`` form the row key.
    """

    name: str
    title: str
    table_columns: tuple[str, ...]
    key_length: int

    @property
    def table(self) -> str:
        return f"run_{self.title}"

    @property
    def columns(self) -> tuple[str, ...]:
        """The report's normalized column names, in the order used by its table and files."""
        return tuple(_COMMON_NAME.get(column, column) for column in self.table_columns)

    @property
    def keys(self) -> tuple[str, ...]:
        return self.columns[: self.key_length]

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort by the key columns; top resources are sorted by descending request count first."""
        return df.orderBy(
            *([F.desc("request_count")] if self is TOP_RESOURCES else []), *self.keys
        )


DAILY_TRAFFIC = Report(
    "q1",
    "daily_traffic",
    ("log_date", "status_code", "request_count", "total_bytes"),
    2,
)
TOP_RESOURCES = Report(
    "q2",
    "top_resources",
    ("resource_path", "request_count", "total_bytes", "distinct_host_count"),
    1,
)
HOURLY_ERRORS = Report(
    "q3",
    "hourly_errors",
    (
        "log_date",
        "log_hour",
        "error_request_count",
        "total_request_count",
        "error_rate",
        "distinct_error_hosts",
    ),
    2,
)
REPORTS = (DAILY_TRAFFIC, TOP_RESOURCES, HOURLY_ERRORS)


def select_reports(names: Iterable[str] = ()) -> tuple[Report, ...]:
    """Return the named reports, deduplicated and in ``REPORTS`` order. Empty input or ``all`` selects all three."""
    requested = {name.lower() for name in names} or {"all"}
    unknown = requested - {"all", *(report.name for report in REPORTS)}
    if unknown:
        raise ValueError(f"unknown report: {', '.join(sorted(unknown))}")
    return tuple(report for report in REPORTS if requested & {"all", report.name})


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename report or run table columns to match the common schema."""
    return df.withColumnsRenamed(_COMMON_NAME)


def union_reports(
    report_dfs: Mapping[Report, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Union several run tables into the common schema, tagging each row with its ``query_name``.

    Dates and rates keep their stored types. Columns missing from a report are filled with nulls.
    """

    def upcast_if_integer(column: str):
        data_type = COMMON_COLUMNS[column]
        return (
            F.col(column).cast(data_type)
            if data_type in ("int", "bigint")
            else F.col(column)
        )

    tagged_dfs = (
        normalize_column_names(df).select(
            F.lit(report.name).alias("query_name"),
            *keep,
            *map(upcast_if_integer, report.columns),
        )
        for report, df in report_dfs.items()
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return union_df.select(
        "query_name",
        *keep,
        *(column for column in COMMON_COLUMNS if column in union_df.columns),
    )
