"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two WORDS",
    "  leading and trailing  ",
    "tabs\tand\x0bfeeds\x0cand\r\nline ends\n\nagain\n \nhere.\nNext, it's done. ",
    "no\u00a0break \u00a0 em\u2003 space\u3000\n\u0085 x \x1c y",
    "ÉCOLE école Straße İstanbul 東京 タワー 🙂🙂 e\u0301",
    "nul\x00byte \ufffd \ufeff",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate text from a Zipf-like word distribution, with occasional sentence breaks."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=num_words
    )
    return "".join(
        _make_word(rank) + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for rank in ranks
    ).strip()


def _make_word(rank: int) -> str:
    syllables = "ta re mi so lu ké na po vi de".split()
    return "".join(syllables[int(digit)] for digit in str(rank))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with at most three partitions. ``ids`` defaults to 0, 1, 2 and so on."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
