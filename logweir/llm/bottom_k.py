"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), as built-in expressions only.

A sketch is the sorted array of the k least distinct shingle hashes of a text. With fewer than k entries it is
the whole set, and every estimate is exact. Sketches that meet in one expression must share their k.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.columns import let

SIZE = 128
SHINGLE_WORDS = 5

_HASH_RANGE = float(2**63)
_SHINGLES_PER_PART = 4096


def sketch(
    text: Column | str, size: int = SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text, in lower case and split at white space.

    A text with fewer words than a shingle is one shingle. Null, or a text without words, has an empty sketch.
    A long text is sketched part by part, so only a bounded number of hashes is sorted at a time.
    """
    if size < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs room for two hashes, and a shingle at least one word"
        )

    def of_words(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle_words, F.lit(0))

        def shingle_hash(first: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(
                    *(F.get(words, first + ahead) for ahead in range(shingle_words))
                ),
                1,
            )

        def add_part(so_far: Column, first: Column) -> Column:
            firsts = F.sequence(first, F.least(first + _SHINGLES_PER_PART - 1, last))
            return merge(so_far, F.transform(firsts, shingle_hash), size)

        parts = F.sequence(F.lit(0), last, F.lit(_SHINGLES_PER_PART))
        return F.when(
            F.size(words) > 0, F.aggregate(parts, _empty_sketch(), add_part)
        ).otherwise(_empty_sketch())

    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    return let(F.transform(words, lambda word: F.xxhash64(word)), of_words)


def merge(one: Column | str, other: Column | str, size: int = SIZE) -> Column:
    """The sketch of all shingles of two sketches; null counts as empty.

    Parts of a text that overlap by one word less than a shingle merge to exactly the sketch of the whole.
    """
    return F.slice(
        F.sort_array(F.array_union(_coalesce_sketch(one), _coalesce_sketch(other))),
        1,
        size,
    )


def merge_groups(
    parts: DataFrame, keys: Sequence[str], column: str = "sketch", size: int = SIZE
) -> DataFrame:
    """``keys`` and the merged sketch of each group. Null is a key like any other.

    Each task passes on only its own least hashes of a group, so a group may be of any size.
    """
    hashes = parts.select(
        F.struct(*keys).alias("key"), F.explode_outer(column).alias("hash")
    ).distinct()
    place = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    least = hashes.withColumn("place", place).where(F.col("place") <= size)
    merged = least.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("merged")
    )
    return merged.select("key.*", F.col("merged").alias(column))


def resemblance(one: Column | str, other: Column | str, size: int = SIZE) -> Column:
    """Estimates the shingles in both texts as a share of those in either; 1 for two empty sketches."""
    common = F.array_intersect(_coalesce_sketch(one), _coalesce_sketch(other))
    return let(
        merge(one, other, size),
        lambda union: _size_ratio(F.array_intersect(union, common), union, 1.0),
    )


def containment(part: Column | str, whole: Column | str, size: int = SIZE) -> Column:
    """Estimates the share of the first text's shingles that the second has too; 1 if the first has none.

    Only hashes up to the end of a full second sketch can be looked up in it. If there is none, the texts
    differ too much in size to tell, and the estimate is 0.
    """
    part, whole = _coalesce_sketch(part), _coalesce_sketch(whole)
    reach = F.coalesce(F.get(whole, size - 1), F.lit(2**63 - 1))
    testable = let(reach, lambda last: F.filter(part, lambda value: value <= last))
    return F.when(F.size(part) == 0, 1.0).otherwise(
        _size_ratio(F.array_intersect(part, whole), testable, 0.0)
    )


def distinct_count(hashes: Column | str, size: int = SIZE) -> Column:
    """Estimates the number of distinct shingles, without bias."""
    hashes = _coalesce_sketch(hashes)
    return F.coalesce(
        (size - 1) * _HASH_RANGE / (F.get(hashes, size - 1) + 1.0),
        F.size(hashes).cast("double"),
    )


def to_hex(hashes: Column | str) -> Column:
    """A sketch as text: 16 lower-case hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(
                _coalesce_sketch(hashes), lambda value: F.lpad(F.hex(value), 16, "0")
            ),
            "",
        )
    )


def from_hex(digits: Column | str) -> Column:
    """The reverse of ``to_hex``."""
    values = F.regexp_extract_all(digits, F.lit("[0-9a-f]{16}"), 0)
    return _coalesce_sketch(
        F.transform(values, lambda value: F.conv(value, 16, 10).cast("long"))
    )


def _size_ratio(some: Column, every: Column, of_nothing: float) -> Column:
    return F.coalesce(F.try_divide(F.size(some), F.size(every)), F.lit(of_nothing))


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")


def _coalesce_sketch(hashes: Column | str) -> Column:
    return F.coalesce(hashes, _empty_sketch())
