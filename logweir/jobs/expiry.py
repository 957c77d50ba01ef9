"""Record store retention: archive daily totals for old dates and delete their records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import parse_date
from logweir.operators.reports import DAY_AND_STATUS, daily_traffic, sum_columns
from logweir.storage.files import SharedPath
from logweir.storage.record_store import RecordStore
from logweir.storage.table import Table

RETAINED_DATES = 30


class TrafficArchive:
    """Daily traffic totals for expired records. Each row is tagged with its source record store version."""

    def __init__(self, path: SharedPath):
        schema = "log_date string, status_code int, request_count bigint, total_bytes bigint, store_version string"
        self.table = Table(path, schema)

    def read(self) -> DataFrame:
        """Sum requests and bytes by date and status, including late-arriving records for already expired dates."""
        return (
            self.table.read()
            .groupBy(*DAY_AND_STATUS)
            .agg(*sum_columns("request_count", "total_bytes"))
        )

    def put(self, records_df: DataFrame, store_version: str) -> None:
        """Replace the archived rows for ``store_version`` with the daily totals of ``records_df``."""
        other_versions_df = self.table.read().where(
            F.col("store_version") != store_version
        )
        totals_df = daily_traffic(records_df).withColumn(
            "store_version", F.lit(store_version)
        )
        self.table.replace(other_versions_df.unionByName(totals_df).hint("rebalance"))


def expire_records(
    store: RecordStore, archive: TrafficArchive, retained_dates: int = RETAINED_DATES
) -> None:
    """Archive and delete all but the latest ``retained_dates`` valid dates, and compact the remaining files.

    Records with invalid dates are retained. The archive is written before the store is atomically replaced,
    so retrying an interrupted run archives nothing twice. Superseded files are deleted only if they were
    written through ``store``; ``store.superseded`` lists the folders of the rest.
    """
    if retained_dates < 1:
        raise ValueError(f"at least 1 date must be retained, not {retained_dates}")
    records_df = store.read()
    parsed_date = parse_date(F.col("log_date"))
    valid_dates_df = (
        records_df.select("log_date").distinct().where(parsed_date.isNotNull())
    )
    cutoff_row = (
        valid_dates_df.orderBy(F.desc("log_date")).offset(retained_dates).first()
    )
    if cutoff_row:
        is_expired = parsed_date.isNotNull() & (
            F.col("log_date") <= cutoff_row.log_date
        )
        archive.put(records_df.where(is_expired), store.location().name)
        store.replace(records_df.where(~is_expired), keep_commit_names=True)
    else:
        store.compact_if_fragmented(most_folders=1)
    store.remove_own_superseded()
