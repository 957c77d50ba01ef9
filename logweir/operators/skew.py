"""Joins and group aggregates that use salting to handle data skew.

A proxy host, the home page or one huge file can each account for a third of a table. Only such hot
keys are salted, so all other rows are shuffled once and nothing else is replicated.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.storage.scratch import materialize

ROWS_PER_SALT = 20_000

# Each hot key uses the smallest sufficient salt count, falling back to the largest.
SALT_COUNTS = (8, 64, 512, 4096, 32768)

# A key that is not among the most frequent 10,000 has less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    row_count: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    lookup_repeats: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup with one row per key, salting hot keys to distribute them across tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``row_count`` names a lookup column
    holding the approximate number of ``rows`` per key; if omitted, the counts are computed.
    With ``lookup_repeats``, the lookup is deduplicated as part of the join's shuffle.
    """
    key_counts = (
        lookup.select(key, F.col(row_count).alias("count"))
        if row_count
        else rows.groupBy(key).count()
    )
    hot_keys_df = key_counts.where(F.col("count") > rows_per_salt).select(
        F.xxhash64(key), "count"
    )
    hot_keys = hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    if not hot_keys:
        return rows.join(
            lookup.dropDuplicates([key]) if lookup_repeats else lookup, key, how
        )
    hashes_by_tier = defaultdict(list)
    for key_hash, count in hot_keys:
        hashes_by_tier[
            next(
                (tier for tier in SALT_COUNTS if tier * rows_per_salt >= count),
                SALT_COUNTS[-1],
            )
        ].append(key_hash)
    salt_count = F.coalesce(
        *(
            F.when(F.xxhash64(key).isin(hashes), tier)
            for tier, hashes in hashes_by_tier.items()
        ),
        F.lit(1),
    )
    # Derive the salt deterministically from the row so that task retries produce the same partitioning.
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), salt_count))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    join_keys = [key, "_salt"]
    return salted_rows.join(
        salted_lookup.dropDuplicates(join_keys) if lookup_repeats else salted_lookup,
        join_keys,
        how,
    ).drop("_salt")


def with_group_totals(
    rows: DataFrame, key: str, totals: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``key`` but without forcing a group into one task.

    ``rows`` is read twice, so materialize it first if it is expensive to compute.
    """
    aggregates = (value.alias(name) for name, value in totals.items())
    group_totals = materialize(
        rows.groupBy(key).agg(F.count("*").alias("_group_rows"), *aggregates)
    )
    return salted_join(rows, group_totals, key, row_count="_group_rows").drop(
        "_group_rows"
    )
