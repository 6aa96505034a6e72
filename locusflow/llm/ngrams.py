"""Interpolated modified Kneser-Ney language model of word pairs.

Counting runs in Spark: tasks count words and pairs of their part and send them
on as sorted arrays, words by range and pairs by hash, so that the pairs of a
common word are spread over all tasks; the task that gets a part merges it and
writes it to the shared folder.  The model is a set of such sorted arrays.  Workers map
them into memory and look words and pairs up by binary search, so a worker
reads only the pages that it needs, whatever the size of the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.llm.files import map_array, put_array
from locusflow.llm.tables import stored
from locusflow.session import job_dir

#: No word contains white space, so this stands for the end of a text.
END = xxhash.xxh64_intdigest(b" ", 42)
#: Words that are hashed before they are counted or scored together.
AT_ONCE = 1 << 21
#: Discounts of counts 1, 2 and 3 or more where the counts allow no estimate.
USUAL_DISCOUNTS = (0.5, 1.0, 1.5)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``, A-Z in lower case, and of its end."""
    words = (text or "").encode().lower().split()
    return np.fromiter((*map(_hash, words), END), np.uint64, len(words) + 1)


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 42)


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Row numbers within the batch and word hashes of about ``AT_ONCE`` words at a time."""
    for batch in batches:
        rows, found, size = [], [], 0
        for row, text in enumerate(batch.column(column)):
            rows.append(row)
            found.append(word_hashes(text.as_py()))
            size += len(found[-1])
            if size > AT_ONCE:
                yield batch, rows, found
                rows, found, size = [], [], 0
        if rows:
            yield batch, rows, found


def _packed(values: np.ndarray) -> bytes:
    """Ascending integers as compressed steps."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _packed_parts(keys: np.ndarray, counts: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
    """One row for each part that has any keys; part ``k`` holds those from ``cuts[k]`` to ``cuts[k + 1]``, ascending."""
    parts = [k for k in range(len(cuts) - 1) if cuts[k] < cuts[k + 1]]
    packed = [_packed(keys[cuts[k] : cuts[k + 1]]) for k in parts]
    tallies = [zstandard.compress(counts[cuts[k] : cuts[k + 1]].astype("<u4").tobytes(), 1) for k in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array(packed, pa.binary()), pa.array(tallies, pa.binary())], ["part", "keys", "counts"]
    )


def _by_range(keys: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Ascending ``keys`` dealt out by range; range ``k`` begins at ``starts[k]``."""
    return _packed_parts(keys, counts, np.append(np.searchsorted(keys, starts), len(keys)))


def _dealt(pairs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that deals ascending ``pairs`` out by hash, each part ascending, and where the parts begin and end."""
    part = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part.astype(np.int32), kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))])


def _merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of packed rows, ascending, with the sums of their counts."""
    keys = np.concatenate([_unpacked(x.as_py()) for x in rows["keys"]])
    counts = np.concatenate([np.frombuffer(zstandard.decompress(x.as_py()), "<u4") for x in rows["counts"]])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts.astype(np.int64), first)


PACKED = "part int, keys binary, counts binary"


def _tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def discounts(tally: list[int]) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts of counts 1, 2 and 3 or more from the numbers of counts 1 to 4."""
    if min(tally) <= 0:
        return USUAL_DISCOUNTS
    base = tally[0] / (tally[0] + 2 * tally[1])
    found = [k - (k + 1) * base * tally[k] / tally[k - 1] for k in (1, 2, 3)]
    return tuple(d if 0 < d < k else usual for k, d, usual in zip((1, 2, 3), found, USUAL_DISCOUNTS))


@dataclass(frozen=True)
class Model:
    """Where the arrays are, and the few numbers that hold for all of them.

    Words are numbered in the order of their hashes; ``first_word`` has the
    number at which each range begins.  The number after the last word stands
    for the beginning of a text, and the one after that for unknown words.
    """

    folder: str
    first_word: tuple[int, ...]
    texts: int
    tokens: int
    pairs: int
    pair_parts: frozenset[int]
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    unseen: float

    @property
    def words(self) -> int:
        return self.first_word[-1]

    @property
    def first_context(self) -> tuple[int, ...]:
        """``first_word`` with room for the beginning of a text in the last range."""
        return (*self.first_word[:-1], self.words + 1)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of ascending word hashes."""
        return _find(self.folder, "words", hashes, _hash_starts(len(self.first_word) - 1), self.first_word, self.words + 1)


def _hash_starts(parts: int) -> np.ndarray:
    return np.array([-(-(k << 64) // parts) for k in range(parts)], np.uint64)


#: For each word, in how many distinct pairs it comes second, and in how many it comes first
#: that were counted once, twice, or more often.
NEIGHBOURS = ("preceded", "followed1", "followed2", "followed3")


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> np.ndarray:
    return map_array(folder, name)


def _find(folder: str, name: str, keys: np.ndarray, starts: np.ndarray, first: tuple[int, ...], missing: int) -> np.ndarray:
    """Places of ascending ``keys`` among the arrays ``name`` of all ranges, or ``missing``."""
    out, cuts = np.full(len(keys), missing, np.int64), np.append(np.searchsorted(keys, starts), len(keys))
    for k in range(len(starts)):
        if cuts[k] < cuts[k + 1] and first[k] < first[k + 1]:
            there, asked = _mapped(folder, f"{name}-{k}"), keys[cuts[k] : cuts[k + 1]]
            at = np.minimum(np.searchsorted(there, asked), len(there) - 1)
            out[cuts[k] : cuts[k + 1]] = np.where(there[at] == asked, at + first[k], missing)
    return out


def _gather(folder: str, name: str, at: np.ndarray, first: tuple[int, ...]) -> np.ndarray:
    """Values at ascending places of the arrays ``name`` of all ranges, 0 beyond the last."""
    out, cuts = np.zeros(len(at), np.int64), np.searchsorted(at, first)
    for k in range(len(first) - 1):
        if cuts[k] < cuts[k + 1]:
            out[cuts[k] : cuts[k + 1]] = _mapped(folder, f"{name}-{k}")[at[cuts[k] : cuts[k + 1]] - first[k]]
    return out


def train(docs: DataFrame) -> Model:
    """Count words and pairs of the ``text`` of all ``docs`` and write the model below the shared folder.

    A null text counts as empty; it still has an end.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    parts, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), job_dir(spark, "ngrams")
    texts = docs.select(F.col("text").cast("string"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in _texts(batches, 0):
            yield _by_range(*np.unique(np.concatenate(found), return_counts=True), _hash_starts(parts))

    def merge_words(rows: pa.Table) -> pa.Table:
        part, (keys, counts) = rows["part"][0].as_py(), _merged(rows)
        put_array(folder, f"words-{part}", keys)
        put_array(folder, f"word_counts-{part}", counts.astype(np.uint64))
        return pa.table({"part": pa.array([part], pa.int32()), "size": [len(keys)], "tokens": [int(counts.sum())], "texts": [int(counts[keys == np.uint64(END)].sum())]})

    merged = texts.mapInArrow(count_words, PACKED).groupBy("part").applyInArrow(merge_words, "part int, size long, tokens long, texts long")
    found = {row["part"]: row for row in merged.collect()}  # one row for each range
    first = (0, *np.cumsum([found[k]["size"] if k in found else 0 for k in range(parts)]).tolist())
    if first[-1] + 2 >= 1 << 32:
        raise ValueError(f"{first[-1]} distinct words are more than a pair has room for")
    texts_seen, tokens = (sum(r[name] for r in found.values()) for name in ("texts", "tokens"))
    model = Model(folder, first, texts_seen, tokens, 0, frozenset(), USUAL_DISCOUNTS, USUAL_DISCOUNTS, 1.0)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, hashes in _texts(batches, 0):
            keys, counts = np.unique(_pairs(model, hashes)[0], return_counts=True)
            order, cuts = _dealt(keys, parts)
            yield _packed_parts(keys[order], counts[order], cuts)

    def merge_pairs(rows: pa.Table) -> pa.Table:
        part, (keys, counts) = rows["part"][0].as_py(), _merged(rows)
        put_array(folder, f"pairs-{part}", keys)
        put_array(folder, f"pair_counts-{part}", counts.astype(np.uint64))
        first, second = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
        neighbours = np.concatenate([second * np.uint64(4), first * np.uint64(4) + np.minimum(counts, 3).astype(np.uint64)])
        starts = np.array(model.first_word[:-1], np.uint64) * np.uint64(4)
        found = _by_range(*np.unique(neighbours, return_counts=True), starts)
        sizes = pa.array([[part, len(keys), *_tally(counts)]] + [None] * (found.num_rows - 1), pa.list_(pa.int64()))
        return pa.Table.from_batches([found]).append_column("sizes", sizes)

    pairs = texts.mapInArrow(count_pairs, PACKED).groupBy("part").applyInArrow(merge_pairs, PACKED + ", sizes array<long>")
    pairs = stored(pairs, "ngram_neighbours")

    def merge_neighbours(rows: pa.Table) -> pa.Table:
        part, (keys, counts) = rows["part"][0].as_py(), _merged(rows)
        low, high = model.first_context[part : part + 2]
        found = np.zeros((high - low, len(NEIGHBOURS)), np.uint32)
        found.reshape(-1)[keys.astype(np.int64) - 4 * low] = counts
        for k, name in enumerate(NEIGHBOURS):
            put_array(folder, f"{name}-{part}", found[:, k])
        return pa.table({"tally": pa.array([_tally(found[:, 0]) + [int((found[:, 0] > 2).sum())]], pa.list_(pa.int64()))})

    by_pair = [row["sizes"] for row in pairs.where("sizes is not null").select("sizes").collect()]
    by_word = [row["tally"] for row in pairs.select("part", "keys", "counts").groupBy("part").applyInArrow(merge_neighbours, "tally array<long>").collect()]
    total = sum(size for _, size, *_ in by_pair)
    pair_discounts = discounts([sum(x) for x in zip(*(tally for _, _, *tally in by_pair))] or [0])
    tally = [sum(x) for x in zip(*by_word)] or [0] * 5
    word_discounts = discounts(tally[:4])
    unseen = (word_discounts[0] * tally[0] + word_discounts[1] * tally[1] + word_discounts[2] * tally[4]) / total if total else 1.0
    pair_parts = frozenset(part for part, *_ in by_pair)
    return replace(
        model, pairs=total, pair_parts=pair_parts, pair_discounts=pair_discounts, word_discounts=word_discounts, unseen=unseen
    )


def _pairs(model: Model, hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, earlier word and word for every word of some texts."""
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    words = model.numbers(distinct)[place]
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[np.cumsum([0, *map(len, hashes[:-1])])] = model.words
    return before.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64), before, words


def _discounted(counts: np.ndarray, by: tuple[float, ...]) -> np.ndarray:
    return counts - np.array([0.0, *by])[np.minimum(counts, 3)]


def _word_scores(model: Model, hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its count in training, its log10 probability by add-0.1 counts, and by the model."""
    pairs, before, words = _pairs(model, hashes)
    folder = model.folder

    distinct, place = np.unique(words, return_inverse=True)
    counts = _gather(folder, "word_counts", distinct, model.first_word)
    plain = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
    alone = np.full(len(distinct), model.unseen / (model.words + 1))
    if model.pairs:
        alone += _discounted(_gather(folder, "preceded", distinct, model.first_word), model.word_discounts) / model.pairs
    counts, plain, alone = counts[place], plain[place], alone[place]

    distinct, place = np.unique(before, return_inverse=True)
    followed, left = np.zeros(len(distinct), np.int64), np.zeros(len(distinct))
    if model.pairs:  # each word but the end is followed as often as it occurs, and each beginning once
        followed = np.where(distinct == model.words, model.texts, _gather(folder, "word_counts", distinct, model.first_word))
        for name, discount in zip(NEIGHBOURS[1:], model.pair_discounts):
            left += discount * _gather(folder, name, distinct, model.first_context)
    followed, left = followed[place], left[place]

    distinct, place = np.unique(pairs, return_inverse=True)
    seen = _pair_counts(model, distinct)[place]
    paired = (_discounted(seen, model.pair_discounts) + left * alone) / np.maximum(followed, 1)
    return counts, plain, np.log10(np.where(followed > 0, paired, alone))


def _pair_counts(model: Model, pairs: np.ndarray) -> np.ndarray:
    """Counts of ascending ``pairs`` in training, 0 for new ones."""
    seen = np.zeros(len(pairs), np.int64)
    order, cuts = _dealt(pairs, len(model.first_word) - 1)
    for k in model.pair_parts:
        asked = order[cuts[k] : cuts[k + 1]]
        if asked.size:
            there = _mapped(model.folder, f"pairs-{k}")
            at = np.minimum(np.searchsorted(there, pairs[asked]), len(there) - 1)
            seen[asked] = np.where(there[at] == pairs[asked], _mapped(model.folder, f"pair_counts-{k}")[at].astype(np.int64), 0)
    return seen


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of the whole text of every document, its end included.

    Returns ``doc_id``; ``n_tokens``, words and the end; ``n_known`` of them that
    the training texts have; ``train_tokens``; ``base_score`` by add-0.1 word
    counts; ``score`` by the model; and ``perplexity`` of the model for each token.  A null text counts as empty.
    """
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, hashes in _texts(batches, 1):
            size = np.array(list(map(len, hashes)))
            counts, plain, smoothed = _word_scores(model, hashes)
            total = lambda x: np.add.reduceat(x, np.cumsum(size) - size)
            scores = total(smoothed)
            with np.errstate(over="ignore"):
                values = [size, total((counts > 0).astype(np.int64)), np.full(len(size), model.tokens), total(plain), scores, 10 ** (-scores / size)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, values)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rate, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    )
