"""Clickstream analysis: page transitions and the sources of dead links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import time_bucket_start
from logweir.functions.http import is_not_found, is_page_view
from logweir.operators.ordering import MAXIMUM, with_preceding_aggregates
from logweir.operators.parsing import with_epoch_second
from logweir.operators.sessions import SESSION_GAP
from logweir.operators.skew import with_group_totals
from logweir.storage.scratch import materialize

_GAPS_PER_SLICE = 24
_ID_BLOCK_BITS = 16


def extract_page_transitions(
    records: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Return one row per transition of a host from one page to another within ``gap_seconds``.

    Views are ordered by time and then by ``record_id``. Each row has the ``host``, ``from_page``, ``to_page``,
    and the ``second`` and ``record_id`` of the later view.

    To avoid skew, no window is partitioned by host alone. A view's predecessor is first looked up in its burst:
    the same second and ID block, which bounds the window size even with heavy duplication. The first view of a
    burst then uses the previous burst, within a time slice that overlaps the end of the previous slice.
    """
    second, page = F.col("second"), F.col("to_page")
    views = with_epoch_second(records.where(is_page_view())).select(
        "host",
        second,
        F.shiftright("record_id", _ID_BLOCK_BITS).alias("id_block"),
        "record_id",
        F.col("resource_path").alias("to_page"),
    )
    burst_window = Window.partitionBy("host", "second", "id_block").orderBy("record_id")
    full_burst_window = burst_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    burst_views = views.withColumns(
        {
            "in_burst": F.lag(page).over(burst_window),
            "closing_page": F.last(page).over(full_burst_window),
        }
    ).where(~F.col("in_burst").eqNullSafe(page))

    is_burst_start = F.col("in_burst").isNull()
    current_slice, lookahead_slice = (
        time_bucket_start(second + offset, gap_seconds * _GAPS_PER_SLICE)
        for offset in (0, gap_seconds)
    )
    slices = F.when(
        is_burst_start & (current_slice != lookahead_slice),
        F.array(current_slice, lookahead_slice),
    ).otherwise(F.array(current_slice))
    # Views that already have a predecessor pass through in single-row window partitions.
    passthrough_key = F.when(~is_burst_start, F.col("record_id"))
    slice_window = Window.partitionBy("host", "slice", passthrough_key).orderBy(
        "second", "id_block"
    )
    previous_burst_page = F.when(
        second - F.lag(second).over(slice_window) <= gap_seconds,
        F.lag("closing_page").over(slice_window),
    )
    sliced_views = burst_views.withColumn("slice", F.explode(slices))
    candidates = sliced_views.withColumn(
        "from_page", F.coalesce("in_burst", previous_burst_page)
    )
    transitions = candidates.where(
        (F.col("slice") == current_slice) & (F.col("from_page") != page)
    )
    return transitions.select("host", "from_page", "to_page", "second", "record_id")


def page_links(records: DataFrame) -> DataFrame:
    """Return the navigation graph as an edge list: ``from_page``, ``to_page`` and ``transition_count``."""
    return (
        extract_page_transitions(records)
        .groupBy("from_page", "to_page")
        .agg(F.count("*").alias("transition_count"))
    )


def aggregate_page_transitions(records: DataFrame) -> DataFrame:
    """Return the navigation graph with each link's distinct host count and transition probability."""
    per_link = extract_page_transitions(records).groupBy("from_page", "to_page")
    links = per_link.agg(
        F.count("*").alias("transition_count"),
        F.count_distinct("host").alias("distinct_hosts"),
    )
    links_with_totals = with_group_totals(
        materialize(links), "from_page", {"departures": F.sum("transition_count")}
    )
    return links_with_totals.select(
        *links.columns,
        (F.col("transition_count") / F.col("departures")).alias("probability")
    )


def dead_link_sources(records: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Aggregate 404s by missing path and the host's last page view in the preceding ``gap_seconds`` (null if none).

    The last view is a running maximum over range partitions, so a high-volume host spans many tasks. Only views in
    the same time bucket as one of the host's 404s, or in the preceding bucket, are included in that sort.
    """
    second = F.col("second")
    bucket = time_bucket_start(F.col("second"), gap_seconds)
    columns = (
        "host",
        "second",
        "record_id",
        "resource_path",
        is_not_found().alias("is_missing"),
    )
    views, not_found = (
        with_epoch_second(records.where(predicate)).select(*columns)
        for predicate in (is_page_view(), is_not_found())
    )
    candidate_buckets = not_found.select(
        "host", F.explode(F.array(bucket, bucket - gap_seconds)).alias("slot")
    ).distinct()
    candidate_views = (
        views.withColumn("slot", bucket)
        .join(candidate_buckets, ["host", "slot"], "left_semi")
        .select(views.columns)
    )
    view = F.when(~F.col("is_missing"), F.struct(second, "record_id", "resource_path"))
    events = materialize(candidate_views.union(not_found)).withColumn("view", view)
    events_with_last_view = with_preceding_aggregates(
        events, ["second", "record_id"], MAXIMUM, {"last_view": "view"}, ["host"]
    )
    source_page = F.when(
        second - F.col("last_view.second") <= gap_seconds,
        F.col("last_view.resource_path"),
    )
    group_keys = (
        F.col("resource_path").alias("missing_path"),
        source_page.alias("source_page"),
    )
    per_dead_link = events_with_last_view.where("is_missing").groupBy(*group_keys)
    return per_dead_link.agg(
        F.count("*").alias("not_found_count"),
        F.count_distinct("host").alias("distinct_hosts"),
        F.timestamp_seconds(F.max(second)).alias("last_seen"),
    )
