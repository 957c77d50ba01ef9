"""Iterative analyses of the navigation graph: PageRank and click depth.

Links are partitioned once and persisted. Each iteration shuffles only the messages between pages, and the state
is checkpointed to shared storage every few iterations, so recovering from a lost executor is cheap.
Neither algorithm has an iteration limit.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.numbers import integer_divide
from logweir.operators.ordering import with_global_row_number
from logweir.operators.skew import salted_join, with_group_totals
from logweir.session import runs_in_tasks
from logweir.storage.scratch import ScratchTable, materialize

HOME_PAGE = "/"
LINKS_PER_PARTITION = 1_000_000

_MIN_PARTITIONS = 4
_ITERATIONS_PER_CHECK = 20
_UNREACHED = 2**31 - 1

_PACKED_BLOCK_SCHEMA = "block bigint, pages array<string>, sources array<int>, targets array<int>, is_inner array<boolean>"
_REACHED_SCHEMA = "page string, clicks int, is_inner boolean"


def compute_pagerank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_partition: int = LINKS_PER_PARTITION,
) -> DataFrame:
    """Compute PageRank with links weighted by ``transition_count``.

    A page's score is 1 plus its incoming contributions, and it distributes the fraction ``damping`` of that score
    over its outgoing links. The scores have converged when no relative change over twenty iterations exceeds
    ``tolerance``. They are then proportional to PageRank, even when dangling pages redistribute their rank uniformly.
    Links from hub pages are salted to spread them across several partitions.
    """
    links = materialize(links.select("from_page", "to_page", "transition_count"))
    score = F.col("worth")
    num_salts = F.ceil(F.count("*") * _MIN_PARTITIONS / links_per_partition).cast("int")
    weighted_links = with_group_totals(
        links,
        "from_page",
        {"departures": F.sum("transition_count"), "salts": num_salts},
    )
    hub_salts = (
        weighted_links.where(F.col("salts") > 1).select("from_page", "salts").distinct()
    )
    hubs = materialize(hub_salts.toDF("to_page", "copies"))
    has_hubs = not hubs.isEmpty()
    link_weights = ScratchTable(
        salted_join(weighted_links, hubs, "to_page", "left").select(
            F.col("from_page").alias("page"),
            F.pmod(F.hash("to_page"), "salts").alias("salt"),
            "to_page",
            F.coalesce("copies", F.lit(1)).alias("copies"),
            (damping * F.col("transition_count") / F.col("departures")).alias("share"),
        )
    )
    join_keys = ["page", "salt"] if has_hubs else ["page"]

    def run_iteration(cached_links: DataFrame, state: DataFrame) -> DataFrame:
        if has_hubs:
            state = state.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
            )
        # A page with no incoming links has no state row, so its score defaults to 1.
        contributions = cached_links.join(
            state.select(*join_keys, score).hint("shuffle_hash"), join_keys, "left"
        ).groupBy("to_page")
        incoming_score = F.sum(F.col("share") * F.coalesce(score, F.lit(1.0)))
        return contributions.agg(F.max("copies"), 1 + incoming_score).toDF(
            "page", "copies", "worth"
        )

    session = _create_iteration_session(
        links.sparkSession, math.ceil(links.count() / links_per_partition)
    )
    with link_weights, _partition_and_persist(
        link_weights.read(session), *join_keys
    ) as cached_links:
        state = ScratchTable(
            cached_links.select("page", "copies", F.lit(1.0).alias("worth")).limit(0)
        )
        has_changed = True
        while has_changed:
            with state as previous_scores:
                scores = previous_scores
                for _ in range(_ITERATIONS_PER_CHECK):
                    scores = run_iteration(
                        cached_links.toDF(*cached_links.columns), scores
                    )
                state = ScratchTable(scores)
                comparison = state.rows.join(
                    previous_scores.select("page", score.alias("before")),
                    "page",
                    "left",
                )
                has_changed = (
                    comparison.where(
                        score - F.zeroifnull("before") > tolerance * score
                    ).count()
                    > 0
                )
    final_scores = (
        _distinct_pages(links)
        .join(state.read(links.sparkSession), "page", "left")
        .fillna({"worth": 1.0})
    )
    return final_scores.select(
        "page", (score / final_scores.agg(F.sum(score)).scalar()).alias("importance")
    )


def click_depth(
    links: DataFrame,
    home: str = HOME_PAGE,
    links_per_partition: int = LINKS_PER_PARTITION,
) -> DataFrame:
    """Return each page's minimum clicks from ``home`` and its predecessor on a shortest path; null if unreachable.

    Ties between predecessors are broken by ascending page path.

    The frontier of newly reached pages is expanded until it is empty. Navigation graphs contain many long chains,
    such as the pages of a manual. Links are therefore sorted by page and split into blocks, which co-locates a
    directory's pages, and each iteration fully traverses the links within each block. A hub spans several blocks.
    """
    page, clicks = F.col("page"), F.col("clicks")
    numbered_links = with_global_row_number(
        links.select(F.col("from_page").alias("page"), "to_page"),
        ["page", "to_page"],
        "number",
    )
    link_count = numbered_links.count()
    block_size = max(
        min(links_per_partition, math.ceil(link_count / _MIN_PARTITIONS)), 1
    )
    link_blocks = ScratchTable(
        numbered_links.withColumn(
            "block", integer_divide(F.col("number") - 1, block_size)
        )
    )
    is_inner = (F.count("*").over(Window.partitionBy("page")) == 1).alias("is_inner")
    senders = ScratchTable(
        link_blocks.rows.select("page", "block").distinct().select("*", is_inner)
    )

    session = _create_iteration_session(
        links.sparkSession, math.ceil(link_count / LINKS_PER_PARTITION)
    )
    links_by_block, senders_by_block = (
        table.read(session).groupBy("block") for table in (link_blocks, senders)
    )
    packed_blocks = links_by_block.cogroup(senders_by_block).applyInArrow(
        _pack_block, _PACKED_BLOCK_SCHEMA
    )
    state = ScratchTable(
        _distinct_pages(numbered_links)
        .where(page == home)
        .withColumns({"clicks": F.lit(0), "is_new": F.lit(True)})
    )
    with _partition_and_persist(
        packed_blocks, "block"
    ) as blocks, _partition_and_persist(
        senders.read(session), "page"
    ) as cached_senders:
        while (frontier := state.read(session).where("is_new")).count():
            starts = (
                cached_senders.join(frontier.hint("shuffle_hash"), "page")
                .select("block", page, clicks)
                .groupBy("block")
            )
            reached = (
                blocks.groupBy("block")
                .cogroup(starts)
                .applyInArrow(_follow_links, _REACHED_SCHEMA)
            )
            known_depths = state.read(session).select(page, clicks.alias("known"))
            is_new = F.min(F.when(~F.col("is_inner"), clicks)) < F.coalesce(
                F.min("known"), F.lit(_UNREACHED)
            )
            depths_by_page = known_depths.unionByName(
                reached, allowMissingColumns=True
            ).groupBy("page")
            min_clicks = F.min(F.coalesce("known", clicks))
            with state:
                state = ScratchTable(
                    depths_by_page.agg(
                        min_clicks.alias("clicks"), is_new.alias("is_new")
                    )
                )

    depths = state.read(links.sparkSession).select(page, clicks)
    incoming_links = link_blocks.rows.where(F.col("to_page") != home).join(
        senders.rows.join(depths, "page"), ["page", "block"]
    )
    predecessors = (
        incoming_links.groupBy("to_page")
        .agg(F.min(F.struct(clicks, page))["page"])
        .toDF("page", "previous_page")
    )
    result = (
        _distinct_pages(numbered_links)
        .join(depths, "page", "left")
        .join(predecessors, "page", "left")
    )
    return result.select(page, clicks.alias("min_clicks"), "previous_page")


def _distinct_pages(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(*links.columns[:2])).alias("page")).distinct()


def _create_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session with fixed partitioning for all iterations; adaptive replanning could only disrupt it."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", max(num_partitions, _MIN_PARTITIONS)
    )
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.constraintPropagation.enabled", False)
    return session


@contextmanager
def _partition_and_persist(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Repartition materialized rows once and persist them. Partitions lost with an executor are recomputed."""
    cached_df = rows.repartition(*keys).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@runs_in_tasks
def _pack_block(links: pa.Table, senders: pa.Table) -> pa.Table:
    """Pack a block into one row of arrays, so its pages are indexed once rather than in every iteration.

    A page is *inner* if all its outgoing links are in this block, so its updates need not propagate to other blocks.
    """
    pages = pc.unique(
        pa.chunked_array(senders["page"].chunks + links["to_page"].chunks)
    )
    sources, targets = (
        pc.index_in(links[column], pages).to_numpy() for column in ("page", "to_page")
    )
    is_inner = np.pad(senders["is_inner"].to_numpy(), (0, len(pages) - len(senders)))
    arrays = {"sources": [sources], "targets": [targets], "is_inner": [is_inner]}
    return pa.table(
        {
            "block": links["block"][:1],
            "pages": pa.ListArray.from_arrays([0, len(pages)], pages),
            **arrays,
        }
    )


def _follow_links(block: pa.Table, starts: pa.Table) -> pa.Table:
    """Return the pages reachable from ``starts`` using only this block's links, with their minimum clicks."""
    pages = block["pages"][0].values
    sources, targets, is_inner = (
        np.asarray(block[name][0].values) for name in ("sources", "targets", "is_inner")
    )
    frontier_depths = (
        starts["clicks"]
        .take(pc.index_in(pages, starts["page"]))
        .fill_null(_UNREACHED)
        .to_numpy()
    )
    depths = np.full(len(pages), _UNREACHED, np.int32)
    while (active_links := (frontier_depths < _UNREACHED)[sources]).any():
        previous_depths = depths.copy()
        np.minimum.at(
            depths, targets[active_links], frontier_depths[sources[active_links]] + 1
        )
        frontier_depths = np.where(
            is_inner & (depths < previous_depths), depths, _UNREACHED
        )
    return pa.table({"page": pages, "clicks": depths, "is_inner": is_inner}).filter(
        depths < _UNREACHED
    )
