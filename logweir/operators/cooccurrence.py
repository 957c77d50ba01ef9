"""Exact co-occurrence counts of pages viewed by the same hosts, without exploding each host's page pairs.

A pair can only be frequent if both its pages are, so infrequent pages are pruned first. The counts
for the remaining pages are the sparse product of the host-by-page matrix with its transpose. Each task
computes the product for its own hosts and emits one aggregated row per page (the "stripes" pattern of Lin
and Dyer), so shuffle size scales with the number of tasks rather than the number of hosts.
Large baskets, such as a crawler's, are salted across tasks, each counting the pairs for a subset of first pages.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.http import is_page_view
from logweir.operators.ordering import with_global_row_number
from logweir.operators.skew import salted_join
from logweir.session import runs_in_tasks
from logweir.storage.scratch import materialize

MAX_UNSALTED_BASKET_SIZE = 512

_SALT_BUCKETS = 64
_VIEWS_PER_PRODUCT = 4_000_000


def page_cooccurrence(
    records: DataFrame,
    min_hosts: int = 3,
    min_share: Fraction = Fraction(1, 1000),
    max_unsalted_size: int = MAX_UNSALTED_BASKET_SIZE,
) -> DataFrame:
    """Return page pairs viewed by at least ``min_hosts`` hosts and ``min_share`` of all viewers, with their lift."""
    page_views = records.where(is_page_view()).select(
        "host", F.col("resource_path").alias("page")
    )
    views = materialize(page_views.distinct())
    host_count = views.select("host").distinct().count()
    min_support = max(min_hosts, math.ceil(host_count * min_share))

    page_support = (
        views.groupBy("page")
        .agg(F.count("*").alias("hosts"))
        .where(F.col("hosts") >= min_support)
    )
    # Number pages by ascending support. Each pair is keyed by its rarer page, so popular pages have short stripes.
    frequent_pages = with_global_row_number(page_support, ["hosts", "page"], "number")
    pairs = _count_pairs(
        build_salted_baskets(
            salted_join(views, frequent_pages, "page", row_count="hosts"),
            max_unsalted_size,
        )
    )
    pairs = pairs.where(F.col("shared_hosts") >= min_support)
    for side in ("first", "second"):
        pairs = pairs.join(
            frequent_pages.select("number", F.struct("page", "hosts")).toDF(
                side, f"{side}_page"
            ),
            side,
        )
    a = F.least("first_page", "second_page")
    b = F.greatest("first_page", "second_page")
    return pairs.select(
        a["page"].alias("page_a"),
        b["page"].alias("page_b"),
        "shared_hosts",
        a["hosts"].alias("hosts_a"),
        b["hosts"].alias("hosts_b"),
        (
            F.col("shared_hosts")
            * float(host_count)
            / (a["hosts"].cast("double") * b["hosts"])
        ).alias("lift"),
    )


def build_salted_baskets(views: DataFrame, max_unsalted_size: int) -> DataFrame:
    """Collect each host's sorted page ``number`` values into ``pages``, replicating large baskets per salt (``lane``).

    Each replica covers the pairs whose first page number modulo ``_SALT_BUCKETS`` equals its salt. Replicas with
    the same salt are colocated in a few tasks, where their pair counts are aggregated before the shuffle.
    """
    # Basket size is bounded by the number of frequent pages, which is at most (pages per viewer) / min_share.
    baskets = views.groupBy("host").agg(
        F.sort_array(F.collect_list("number")).alias("pages")
    )
    unsalted = baskets.where(F.size("pages").between(2, max_unsalted_size)).select(
        "pages", F.lit(-1).alias("lane")
    )
    salt = F.explode(
        F.array_distinct(
            F.transform("pages", lambda page: (page % _SALT_BUCKETS).cast("int"))
        )
    )
    # Baskets are small but expensive to process, so set the partition count to stop AQE coalescing them by size.
    partition_count = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = baskets.where(F.size("pages") > max_unsalted_size).withColumn("lane", salt)
    repartitioned = salted.repartition(
        partition_count,
        "lane",
        F.pmod(F.hash("host"), F.lit(partition_count // _SALT_BUCKETS + 1)),
    )
    return unsalted.union(repartitioned.select(unsalted.columns))


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count ``shared_hosts`` for each pair of page numbers, where ``first`` is less than ``second``."""
    stripes = baskets.mapInArrow(
        _count_pairs_in_batches,
        "first bigint, seconds array<bigint>, counts array<bigint>",
    )
    stripe_entry = F.inline(F.arrays_zip("seconds", "counts")).alias("second", "hosts")
    partial_counts = stripes.repartition("first").select("first", stripe_entry)
    return partial_counts.groupBy("first", "second").agg(
        F.sum("hosts").alias("shared_hosts")
    )


@runs_in_tasks
def _count_pairs_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, view_count = [], 0
    for batch in batches:
        buffer.append(batch)
        view_count += len(batch["pages"].values)
        if view_count >= _VIEWS_PER_PRODUCT:
            yield from _upper_triangle_counts(pa.concat_batches(buffer))
            buffer, view_count = [], 0
    if view_count:
        yield from _upper_triangle_counts(pa.concat_batches(buffer))


@runs_in_tasks
def _upper_triangle_counts(dealt: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each page's co-occurrence counts with higher-numbered pages, given a batch of sorted baskets."""
    pages = dealt["pages"].flatten().to_numpy()
    basket_sizes = pc.list_value_length(dealt["pages"]).to_numpy()
    basket_ends = np.repeat(np.cumsum(basket_sizes), basket_sizes)
    salts = np.repeat(dealt["lane"].to_numpy(), basket_sizes)
    first_indices = np.flatnonzero((salts < 0) | (pages % _SALT_BUCKETS == salts))
    sorted_indices = first_indices[np.argsort(pages[first_indices], kind="stable")]
    for indices in np.split(
        sorted_indices, np.flatnonzero(np.diff(pages[sorted_indices])) + 1
    ):
        tail_sizes = basket_ends[indices] - indices - 1
        tail_indices = np.repeat(
            basket_ends[indices] - np.cumsum(tail_sizes), tail_sizes
        ) + np.arange(tail_sizes.sum())
        second_pages, counts = np.unique(pages[tail_indices], return_counts=True)
        yield pa.record_batch(
            {"first": pages[indices[:1]], "seconds": [second_pages], "counts": [counts]}
        )
