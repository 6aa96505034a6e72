"""Spelling variants: grouping the words of a corpus that differ by one letter.

Whether two words are one edit apart is found with bit sets.  An index says for
each letter and position which words have the letter there.  Going along a word,
four sets of candidates are kept up to date with a few operations on whole sets:
those without a difference so far, and those with one letter replaced, inserted or
deleted, of which the latter two are compared one position further on or back.

Words one edit apart share their first or their second half, as the edit is in
one of them only.  The vocabulary is therefore dealt out by halves, and each list
of words that share one has an index of its own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.llm.groups import member_lists
from locusflow.llm.tables import stored

#: A word: a run of Latin letters.
RUN = r"[A-Za-zÀ-ÿ]+"
#: Shortest words, and least number of occurrences, that are grouped.
LETTERS, OCCURRENCES = 6, 5
#: A form occurs at least so many times as often as its variant.
RATIO = 5
#: Words that a task counts before it hands them on, and words in an index, about.
COUNTED, INDEXED = 500_000, 4000


def count_words(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """``(word, n)``: words of all texts, A-Z in lower case, with how often they occur.

    Only ``text`` is used; a null text has no words.  Words that are shorter than
    ``letters`` or rarer than ``occurrences`` are left out.  Repeated rows count as often as they come.
    """
    long_run = re.compile(RUN[:-1] + f"{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(long_run.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def near_words(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of each two words of ``words``, which are distinct, that are exactly one edit apart; in both orders."""
    having: dict[tuple[int, str], int] = defaultdict(int)
    long: dict[int, int] = defaultdict(int)
    for k, word in enumerate(words):
        long[len(word)] |= 1 << k
        for place, letter in enumerate(word):
            having[place, letter] |= 1 << k
    everything = (1 << len(words)) - 1
    for k, word in enumerate(words):
        same, replaced, inserted, deleted = everything, 0, 0, 0
        for place, letter in enumerate(word):
            here = having.get((place, letter), 0)
            replaced = replaced & here | same & ~here
            inserted = (inserted | same) & having.get((place + 1, letter), 0)
            deleted = deleted & having.get((place - 1, letter), 0) | same
            same &= here
        n = len(word)
        near = replaced & long.get(n, 0) | (inserted | same) & long.get(n + 1, 0) | deleted & long.get(n - 1, 0)
        while near:
            lowest = near & -near
            yield k, lowest.bit_length() - 1
            near ^= lowest


def _near_pairs(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for each two words one edit apart, in both orders."""
    # A pair meets where ``short`` is the length of its shorter word.
    dealt = words.withColumn("short", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    half = F.floor(F.col("short") / 2).cast("int")
    halves = F.array(
        F.concat(F.lit("<"), F.substring("word", F.lit(1), half)),
        F.concat(F.lit(">"), F.right("word", F.col("short") - half)),
    )
    dealt = dealt.select("word", "n", "short", F.explode(halves).alias("half"))
    lists = member_lists(dealt, ["short", "half"], F.struct("word", "n"), F.lit(1), INDEXED)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                members = sorted({(m["word"], m["n"]) for m in members.as_py()})
                found = list(near_words([word for word, _ in members]))
                if found:
                    ones, others = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([members[k][0] for k in ones]), pa.array([members[k][0] for k in others]), pa.array([members[k][1] for k in others])],
                        ["word", "near", "near_n"],
                    )

    return lists.select("members").mapInArrow(compare, "word string, near string, near_n long").distinct()


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Groups the words of a ``(word, n)`` table with distinct words by their most frequent spelling.

    Two words are near if one inserted, deleted or replaced letter makes one of the
    other.  Returns ``word``; ``form``, its near word with the largest ``n`` if that
    is at least ``ratio`` times its own (the first in code point order of several);
    ``root``, the end of the chain of forms, the word itself without one; ``n``;
    ``n_near``, how many words are near; and ``form_n``.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = _near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.less")
    often = form_n >= ratio * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, F.col("best.near")).alias("form"), F.when(often, form_n).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = _ends(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(steps: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``root`` from word to word ends; each round doubles the steps taken."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        taken = stored(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling_roots")
        steps = taken.select("word", "root")
        if taken.where("further is not null").isEmpty():
            return steps
