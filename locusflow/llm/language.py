"""Language identification by a byte convolutional network.

The network reads windows of bytes.  Filters of several widths slide over a
window, each keeps its strongest response, and a softmax over these gives the
languages.  As the input is one byte per place, a filter is a table of weights
by place and byte value, and its response a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusflow.llm.tables import stored

WIDTHS, FILTERS, WINDOW = (2, 3, 4), 16, 128
#: Training documents for each language and windows for each of them, at most.
DOCS_PER_LANGUAGE, WINDOWS_PER_DOC = 1000, 4
EPOCHS, BATCH, RATE = 12, 32, 0.05
#: Windows that go through the network at once.
AT_ONCE = 256
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def windows(text: str) -> np.ndarray:
    """The UTF-8 bytes of the whole text in rows of ``WINDOW``, the last one filled up with zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    rows = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    rows.ravel()[: len(data)] = data
    return rows


class ByteConvNet:
    """Weights of the network and its training by stochastic gradient descent."""

    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(7)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.top = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter, at least 0, and where in the window it is."""
        best, places = [], []
        for table in self.filters:
            n = x.shape[1] - len(table) + 1
            response = table[0][x[:, :n]]
            for k in range(1, len(table)):
                response += table[k][x[:, k : k + n]]
            places.append(response.argmax(axis=1) if self.training else None)
            best.append(response.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0), places

    training = False

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self._softmax(np.concatenate([self._pooled(x[at : at + AT_ONCE])[0] for at in range(0, len(x), AT_ONCE)]))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.top + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, x: np.ndarray, y: np.ndarray) -> ByteConvNet:
        """Learn from windows ``x`` with language numbers ``y``; classes weigh the same whatever their size."""
        rng, self.training = np.random.default_rng(11), True
        weight = (len(y) / (len(self.languages) * np.maximum(np.bincount(y, minlength=len(self.languages)), 1))).astype(np.float32)
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            order = rng.permutation(len(y))
            for at in range(0, len(y), BATCH):
                rows = order[at : at + BATCH]
                pooled, places = self._pooled(x[rows])
                error = self._softmax(pooled)
                error[np.arange(len(rows)), y[rows]] -= 1
                error *= weight[y[rows], None] / len(rows)
                back = (error @ self.top.T) * (pooled > 0)
                self.top -= rate * (pooled.T @ error)
                self.bias -= rate * error.sum(axis=0)
                for f, (table, place) in enumerate(zip(self.filters, places)):
                    step = rate * back[:, f * FILTERS : (f + 1) * FILTERS]
                    for k in range(len(table)):
                        seen = np.take_along_axis(x[rows], place + k, axis=1)
                        np.subtract.at(table[k], (seen, np.arange(FILTERS)), step)
        self.training = False
        return self


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> ByteConvNet:
    """Learn from ``text`` and ``lang`` of ``labelled``; rows without either are skipped.

    At most ``docs_per_language`` documents of a language are read, chosen by
    hashed ``doc_id``, with up to ``WINDOWS_PER_DOC`` windows spread over each.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    known = labelled.where("lang is not null and text is not null")
    # Those far behind the wanted number are left out first, so that a common language is never ranked as a whole.
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("n")), "language_sizes")
    place = (F.xxhash64("doc_id") / float(1 << 64) + 0.5) * F.col("n")
    likely = known.select("doc_id", "lang").join(sizes, "lang").where(place <= 2 * docs_per_language + 100)
    chosen = likely.withColumn("rank", rank).where(F.col("rank") <= docs_per_language)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, rows = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if LETTER.search(text):
                    found = windows(text)
                    for k in np.unique(np.linspace(0, len(found) - 1, WINDOWS_PER_DOC).astype(int)):
                        langs.append(lang)
                        rows.append(found[k].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(rows, pa.binary())], ["lang", "bytes"])

    sample = known.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")
    rows = sorted((r["lang"], bytes(r["bytes"])) for r in sample.select("lang", "text").mapInArrow(spread, "lang string, bytes binary").collect())
    languages = sorted({lang for lang, _ in rows})
    net = ByteConvNet(languages)
    if len(languages) > 1:
        x = np.frombuffer(b"".join(data for _, data in rows), np.uint8).reshape(-1, WINDOW)
        net.fit(x, np.array([languages.index(lang) for lang, _ in rows]))
    return net


def language_of(net: ByteConvNet) -> Callable[[Column], Column]:
    """A function of a text column: ``lang`` and ``score`` of each whole text.

    ``score`` is the mean probability of the language over all windows.  A null
    text, or one without a letter, is ``und`` with score 0; so is every text if
    the network knows no language.
    """

    @F.pandas_udf("lang string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                if text and net.languages and LETTER.search(text):
                    mean = net.probabilities(windows(text)).mean(axis=0)
                    found.append((net.languages[mean.argmax()], min(1.0, float(mean.max()))))
                else:
                    found.append((UNDETERMINED, 0.0))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return classify


def predict(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document; only ``doc_id`` and ``text`` are read."""
    found = docs.select("doc_id", language_of(net)(F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def identified(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """The documents whose language can be told, all columns kept; a null ``lang`` is filled with what was found.

    A null text, or one without a letter, has no language.  Repeated rows are each judged alone.
    """
    # Not deterministic on paper only, so that the filter below does not run the network a second time.
    found = language_of(net).asNondeterministic()(F.col("text").cast("string")).alias("found")
    told = docs.select(F.struct("*").alias("doc"), found).where(F.col("found.lang") != UNDETERMINED)
    lang = F.coalesce("doc.lang", "found.lang").alias("lang")
    return told.select(*[lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])
