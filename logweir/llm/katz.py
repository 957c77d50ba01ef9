"""A back-off language model (Katz, "Estimation of probabilities from sparse data", 1987).

A token that was seen after its history gets the Good-Turing discounted count of that n-gram, divided by the
history's total. Any other token gets its probability after a shorter history, times a weight that makes all
probabilities after the history add up to one. What unigrams give up goes to unknown words, as one token.

The vocabulary and the table of each order are sharded by the hash of whole entries, and blocks of documents
send only their distinct entries. A frequent word or history therefore burdens no shard more than another.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    flatten_lists,
    list_array,
    lowercase_words,
    lengths_to_offsets,
    ranges,
    unique_with_inverse,
    segment_sums,
    totals,
)
from logweir.llm.parts import (
    BLOCK_BYTES,
    Cells,
    Columns,
    Shuffle,
    Parts,
    restore_request_order,
    hash_partition,
)
from logweir.llm.word_blocks import (
    shuffle_words_to_shards,
    get_word_shard_ids,
    schema_with_doc_id,
    build_word_blocks,
    create_word_shards,
)
from logweir.storage.files import SharedPath

ORDER = 2

# Higher counts are taken to be reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_NGRAMS_PER_SHARD = 1_200_000
_UNKNOWN, _BEGIN, _END, _FIRST_WORD = range(4)

# A table holds the ``count`` of each n-gram and, below the highest order, what it needs as a history.
_LOOKUP_DEFAULTS = {"count": 0, "total": 0, "backoff": 1.0}
_LOOKUP_TYPES = {"count": pa.int64(), "total": pa.int64(), "backoff": pa.float64()}

# N-grams as one array of word ids per place.
NGrams = Sequence[np.ndarray]


@dataclass(frozen=True)
class KatzModel:
    """``tables`` and ``discounts`` are listed by order. ``tokens`` and ``distinct_tokens`` include the end token."""

    vocabulary: Parts
    tables: Sequence[Parts]
    discounts: Sequence[np.ndarray]
    tokens: int
    distinct_tokens: int
    unigram_total: int
    unknown_probability: float

    def score(
        self,
        docs: DataFrame,
        added_count: float = 0.1,
        block_bytes: int = BLOCK_BYTES // 2,
    ) -> DataFrame:
        """Scores the whole ``text`` of every row; null counts as empty, which leaves the end token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``score`` (the log10 probability) and,
        for comparison, ``base_score``: the same under unigram counts that are raised by ``added_count``.
        Rows with a null or repeated ``doc_id`` are rows like any other; other columns are ignored.
        """
        base_total = self.tokens + added_count * (self.distinct_tokens + 1)

        def summarize(
            offsets: np.ndarray, counts: np.ndarray, scores: np.ndarray
        ) -> Columns:
            return {
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(counts > 0, offsets),
                "base_score": segment_sums(
                    np.log10((counts + added_count) / base_total), offsets, np.float64
                ),
                "score": segment_sums(scores, offsets, np.float64),
            }

        fields = "n_tokens long, n_known long, base_score double, score double"
        return self._evaluate(docs, summarize, fields, block_bytes)

    def token_scores(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES // 2
    ) -> DataFrame:
        """``doc_id`` and ``scores``, the log10 probability of each word and of the end, for every row."""

        def listed(
            offsets: np.ndarray, counts: np.ndarray, scores: np.ndarray
        ) -> Columns:
            return {"scores": list_array(scores, offsets)}

        return self._evaluate(docs, listed, "scores array<double>", block_bytes)

    def save(self, folder: SharedPath) -> None:
        """Writes the model's tables to a new folder, from which ``load`` reads it in any later application."""
        for number, parts in enumerate([self.vocabulary, *self.tables]):
            parts.save(folder / _table_name(number))
        constants = {
            name: value
            for name, value in vars(self).items()
            if name not in ("vocabulary", "tables")
        }
        (folder / "model.json").write_text(
            json.dumps(constants, default=np.ndarray.tolist)
        )

    def _evaluate(
        self,
        docs: DataFrame,
        report: Callable[..., Columns],
        fields: str,
        block_bytes: int,
    ) -> DataFrame:
        order = len(self.tables)
        shards = [table.count for table in self.tables]
        discounts = self.discounts
        unigram_total = self.unigram_total
        unknown = self.unknown_probability
        blocks = _assign_word_ids(
            build_word_blocks(docs, F.col("text"), lowercase_words, block_bytes),
            self.vocabulary,
        )

        def evaluate(block: pa.Table, ids: pa.Table, *answers: pa.Table) -> pa.Table:
            tokens, offsets = _pad_tokens(order, block, ids)
            at = np.flatnonzero(tokens[order - 1 :] != _BEGIN)
            found, places = _align_lookup_results(
                _extract_ngrams(tokens, order, 1), shards[0], answers[0]
            )
            unigram_counts = found["count"][places[at]]
            seen = _apply_discounts(unigram_counts, discounts[0]) / unigram_total
            probabilities = np.where(unigram_counts > 0, seen, unknown)
            for size in range(2, order + 1):
                histories = places[at - 1]
                probabilities *= found["backoff"][histories]
                history_totals = found["total"][histories]
                found, places = _align_lookup_results(
                    _extract_ngrams(tokens, order, size),
                    shards[size - 1],
                    answers[size - 1],
                )
                counts = found["count"][places[at]]
                np.divide(
                    _apply_discounts(counts, discounts[size - 1]),
                    history_totals,
                    probabilities,
                    where=counts > 0,
                )
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    **report(offsets, unigram_counts, np.log10(probabilities)),
                }
            )

        answers = [
            _look_up_ngrams(
                blocks,
                ["docs", "ids"],
                partial(_extract_block_ngrams, order, size),
                size,
                table,
                size < order,
            )
            for size, table in enumerate(self.tables, 1)
        ]
        return blocks.apply(
            ["docs", "ids"], evaluate, schema_with_doc_id(docs, fields), answers
        )


def fit(
    docs: DataFrame,
    order: int = ORDER,
    discounted_up_to: int = MAX_DISCOUNTED_COUNT,
    block_bytes: int = BLOCK_BYTES // 2,
) -> KatzModel:
    """Counts all n-grams of every ``text``, without pruning; repeated rows count again.

    Tokens are the words, with A-Z in lower case, and then an end token. Null counts as empty. A history whose
    n-grams give up nothing has its total raised by one, so no token is impossible. Without any row, every
    token is unknown and has the probability 1.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    words = build_word_blocks(docs, F.col("text"), lowercase_words, block_bytes)
    shards = create_word_shards(words)
    vocabulary = shards.derive(
        [], _distinct_words, ["words"], [shuffle_words_to_shards(words, shards)]
    )
    blocks = _assign_word_ids(words, vocabulary)
    tables = [_build_ngram_table(blocks, order, size) for size in range(1, order + 1)]
    blocks.remove()

    spectra = [_counts_of_counts(table, discounted_up_to + 1) for table in tables]
    discounts = [good_turing_discounts(grams[:-1]) for grams, _ in spectra]
    distinct, occurrences = spectra[0]
    tokens = int(occurrences.sum())
    freed = float(occurrences[:-1] @ (1 - discounts[0]))
    total = tokens + (freed == 0)
    for size in range(2, order + 1):
        tables[size - 2] = _with_backoff_weights(tables[:size], discounts, total)
    return KatzModel(
        vocabulary,
        tables,
        discounts,
        tokens,
        int(distinct[1:].sum()),
        total,
        (freed or 1) / total,
    )


def load(folder: SharedPath) -> KatzModel:
    """A model that ``KatzModel.save`` wrote."""
    constants = json.loads((folder / "model.json").read_text())
    discounts = list(map(np.array, constants.pop("discounts")))
    vocabulary, *tables = (
        Parts.load(folder / _table_name(number)) for number in range(len(discounts) + 1)
    )
    return KatzModel(vocabulary, tables, discounts, **constants)


def _table_name(order: int) -> str:
    return f"order_{order}" if order else "vocabulary"


def good_turing_discounts(grams_by_count: np.ndarray) -> np.ndarray:
    """The factors for the counts 0 to k + 1, from how many n-grams have each of those counts.

    The last factor is 1 and stands for all higher counts. So is one whose estimate does not lie between
    0 and 1, as happens in small or much duplicated corpora.
    """
    grams = grams_by_count.astype(float)
    counts = np.arange(len(grams_by_count))
    with np.errstate(divide="ignore", invalid="ignore"):
        undiscounted = counts[-1] * grams[-1] / grams[1]
        factors = (
            counts[1:] * grams[1:] / (counts[:-1] * grams[:-1]) - undiscounted
        ) / (1 - undiscounted)
    return np.append(np.where((factors > 0) & (factors < 1), factors, 1.0), 1.0)


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _distinct_words(asked: pa.Table) -> Cells:
    return {"words": {"word": pc.unique(asked["word"])}}


def _assign_word_ids(blocks: Parts, vocabulary: Parts) -> Parts:
    """Replaces the ``words`` of blocks by their ``ids``. A word's id is made of its shard and its place there."""
    count = vocabulary.count

    def find(words: pa.Table, asked: pa.Table) -> Columns:
        places = pc.index_in(asked["word"], words["word"].combine_chunks())
        return {"target": asked["source"], "place": places.fill_null(-1)}

    def number(words: pa.Table, answers: pa.Table) -> Cells:
        shards = get_word_shard_ids(words, count)
        places = (
            restore_request_order(answers, shards)["place"].to_numpy().astype(np.int64)
        )
        return {
            "ids": {
                "id": np.where(
                    places < 0, _UNKNOWN, _FIRST_WORD + places * count + shards
                )
            }
        }

    answers = vocabulary.send(
        ["words"],
        find,
        {"place": pa.int32()},
        blocks,
        [shuffle_words_to_shards(blocks, vocabulary)],
    )
    numbered = blocks.derive(["words"], number, ["ids"], [answers], keep=["docs"])
    blocks.remove()
    return numbered


def _pad_tokens(
    order: int, block: pa.Table, ids: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block, each text padded with begin tokens; and the texts' offsets without that padding."""
    codes, offsets = flatten_lists(block["codes"])
    words, padding = np.diff(offsets), 2 * (order - 1)
    padded = lengths_to_offsets(padding + words + 1)
    tokens = np.full(padded[-1], _BEGIN)
    tokens[ranges(padded[:-1] + padding, words)] = ids["id"].to_numpy()[
        codes.to_numpy()
    ]
    tokens[padded[1:] - 1] = _END
    return tokens, lengths_to_offsets(words + 1)


def _extract_ngrams(tokens: np.ndarray, order: int, size: int) -> NGrams:
    """The n-gram that ends at each token from the ``order``-th on."""
    return [
        tokens[order - 1 - back : len(tokens) - back] for back in reversed(range(size))
    ]


def _extract_block_ngrams(
    order: int, size: int, block: pa.Table, ids: pa.Table
) -> NGrams:
    return _extract_ngrams(_pad_tokens(order, block, ids)[0], order, size)


def _word_fields(size: int) -> dict[str, pa.DataType]:
    return {f"word{place}": pa.int64() for place in range(size)}


def _get_word_columns(entries: pa.Table) -> NGrams:
    return [
        entries[name].to_numpy()
        for name in entries.column_names
        if name.startswith("word")
    ]


def _assign_shards(grams: NGrams, shards: int) -> Columns:
    return {
        "target": hash_partition(shards, *grams),
        **dict(zip(_word_fields(len(grams)), grams)),
    }


def _keys(grams: NGrams) -> tuple[np.ndarray, Callable[[np.ndarray], NGrams]]:
    """One integer per n-gram that compares as the n-grams do, and the way from such keys back to n-grams."""
    *histories, words = grams
    if not histories:
        return words, lambda keys: [keys]
    prefixes, restore_histories = _keys(histories)
    originals = None
    if (int(prefixes.max(initial=0)) + 1) * (int(words.max(initial=0)) + 1) >= 2**63:
        originals, (prefixes, words) = zip(
            *(np.unique(values, return_inverse=True) for values in (prefixes, words))
        )
    base = words.max(initial=0) + 1

    def restore(keys: np.ndarray) -> NGrams:
        before = keys // base
        last = keys - before * base
        if originals:
            before = originals[0][before]
            last = originals[1][last]
        return [*restore_histories(before), last]

    return prefixes * base + words, restore


def _count_distinct_ngrams(grams: NGrams) -> tuple[NGrams, np.ndarray]:
    """The distinct n-grams in order, and how often each occurs."""
    keys, restore = _keys(grams)
    distinct, counts = np.unique(keys, return_counts=True)
    return restore(distinct), counts


def _deduplicate_ngrams(grams: NGrams) -> tuple[NGrams, np.ndarray]:
    """The distinct n-grams in order, and each n-gram's place among them."""
    keys, restore = _keys(grams)
    distinct, places = unique_with_inverse(keys)
    return restore(distinct), places


def _find(table: pa.Table, grams: NGrams) -> np.ndarray:
    """The row of a table that holds each n-gram, or else the row after its last."""
    keys, _ = _keys(
        [np.concatenate(both) for both in zip(_get_word_columns(table), grams)]
    )
    distinct, places = unique_with_inverse(keys)
    rows = np.full(len(distinct), len(table), places.dtype)
    rows[places[: len(table)]] = np.arange(len(table))
    return rows[places[len(table) :]]


def _build_ngram_table(blocks: Parts, order: int, size: int) -> Parts:
    """The table of one order. N-grams that end in the padding are kept with the count 0, to serve as histories."""
    entries = blocks.sizes["ids"] if size == 1 else _count_tokens(blocks)
    shards = Parts.shards(blocks.rows.sparkSession, entries, _NGRAMS_PER_SHARD)
    count = shards.count

    def tally(block: pa.Table, ids: pa.Table) -> Columns:
        grams, counts = _count_distinct_ngrams(
            _extract_block_ngrams(order, size, block, ids)
        )
        return {**_assign_shards(grams, count), "count": counts * (grams[-1] != _BEGIN)}

    def add_up(tallies: pa.Table) -> Cells:
        grams, places = _deduplicate_ngrams(_get_word_columns(tallies))
        return {
            "grams": {
                **dict(zip(_word_fields(size), grams)),
                "count": totals(places, tallies["count"].to_numpy()),
            }
        }

    tallies = blocks.send(
        ["docs", "ids"], tally, {**_word_fields(size), "count": pa.int64()}, to=shards
    )
    return shards.derive([], add_up, ["grams"], [tallies])


def _count_tokens(blocks: Parts) -> int:
    def count(block: pa.Table) -> pa.Table:
        return pa.table(
            {"tokens": [len(block) + len(flatten_lists(block["codes"])[0])]}
        )

    return (
        blocks.apply(["docs"], count, "tokens long").agg(F.sum("tokens")).first()[0]
        or 0
    )


def _counts_of_counts(table: Parts, up_to: int) -> tuple[np.ndarray, np.ndarray]:
    """For each count from 0 to ``up_to``, and for all higher ones together: the n-grams and their occurrences."""

    def tally(grams: pa.Table) -> pa.Table:
        counts = grams["count"].to_numpy()
        classes = np.minimum(counts, up_to + 1)
        size = up_to + 2
        spectrum = {
            "grams": np.bincount(classes, minlength=size),
            "occurrences": totals(classes, counts, size),
        }
        return pa.table({"class": np.arange(size), **spectrum})

    spectra = table.apply(["grams"], tally, "class long, grams long, occurrences long")
    _, grams, occurrences = np.array(
        sorted(spectra.groupBy("class").sum("grams", "occurrences").collect())
    ).T
    return grams, occurrences


def _look_up_ngrams(
    askers: Parts,
    cells: Sequence[str],
    grams_of: Callable[..., NGrams],
    size: int,
    table: Parts,
    as_history: bool,
) -> Shuffle:
    """The table's answers for the n-grams that ``grams_of`` makes of each part. See ``_lined_up``."""
    shards = table.count
    names = list(_LOOKUP_DEFAULTS) if as_history else ["count"]

    def ask(*tables: pa.Table) -> Columns:
        return _assign_shards(_count_distinct_ngrams(grams_of(*tables))[0], shards)

    def answer(stored: pa.Table, asked: pa.Table) -> Columns:
        rows = _find(stored, _get_word_columns(asked))
        answers = {
            name: np.append(stored[name].to_numpy(), _LOOKUP_DEFAULTS[name])[rows]
            for name in names
        }
        return {"target": asked["source"], **answers}

    asked = askers.send(cells, ask, _word_fields(size), to=table)
    return table.send(
        ["grams"],
        answer,
        {name: _LOOKUP_TYPES[name] for name in names},
        to=askers,
        inbox=[asked],
    )


def _align_lookup_results(
    grams: NGrams, shards: int, answers: pa.Table
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The answers of ``_look_up`` by column, and the place of each n-gram's answer."""
    distinct, places = _deduplicate_ngrams(grams)
    answers = restore_request_order(answers, hash_partition(shards, *distinct))
    return {name: answers[name].to_numpy() for name in answers.column_names}, places


def _with_backoff_weights(
    tables: Sequence[Parts], discounts: Sequence[np.ndarray], unigram_total: int
) -> Parts:
    """Replaces the last table but one by a table that also has each n-gram's ``total`` and ``backoff`` as a history.

    The weight is what the history's n-grams give up, over what the shorter history leaves for all other tokens.
    """
    *shorter, histories, longest = tables
    size = len(tables)
    shards = [table.count for table in tables]
    sums = {"total": pa.int64(), "freed": pa.float64(), "shorter": pa.float64()}
    inbox = [
        _look_up_ngrams(
            longest,
            ["grams"],
            lambda grams: _get_word_columns(grams)[1:],
            size - 1,
            histories,
            False,
        )
    ]
    if shorter:
        inbox.append(
            _look_up_ngrams(
                longest,
                ["grams"],
                lambda grams: _get_word_columns(grams)[1:-1],
                size - 2,
                shorter[-1],
                True,
            )
        )

    def sum_by_history(
        stored: pa.Table, suffixes: pa.Table, suffix_histories: pa.Table | None = None
    ) -> Columns:
        grams = _get_word_columns(stored)
        counts = stored["count"].to_numpy()
        found, places = _align_lookup_results(grams[1:], shards[-2], suffixes)
        suffix_counts = found["count"][places]
        suffix_totals = unigram_total
        if suffix_histories is not None:
            found, places = _align_lookup_results(
                grams[1:-1], shards[-3], suffix_histories
            )
            suffix_totals = np.maximum(found["total"][places], 1)
        distinct, places = _deduplicate_ngrams(grams[:-1])
        return {
            **_assign_shards(distinct, shards[-2]),
            "total": totals(places, counts),
            "freed": np.bincount(
                places, counts - _apply_discounts(counts, discounts[size - 1])
            ),
            "shorter": np.bincount(
                places,
                _apply_discounts(suffix_counts, discounts[size - 2]) / suffix_totals,
            ),
        }

    def weigh(stored: pa.Table, partial_sums: pa.Table) -> Cells:
        rows = _find(stored, _get_word_columns(partial_sums))
        held = len(stored)
        total, freed, taken = (
            np.bincount(rows, partial_sums[name].to_numpy(), held)[:held]
            for name in sums
        )
        total = total + (freed == 0)
        freed = freed + (freed == 0)
        weights = freed / total / (1 - taken)
        return {
            "grams": stored.append_column(
                "total", [total.astype(np.int64)]
            ).append_column("backoff", [weights])
        }

    partial_sums = longest.send(
        ["grams"], sum_by_history, {**_word_fields(size - 1), **sums}, histories, inbox
    )
    weighed = histories.derive(["grams"], weigh, ["grams"], [partial_sums])
    histories.remove()
    return weighed
