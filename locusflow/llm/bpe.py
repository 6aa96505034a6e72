"""Byte-level BPE over a corpus, with each distinct word encoded once.

Texts are split into words (the tokenizer's pre-tokens).  Documents are
numbered in chunks: a chunk holds its distinct words once, and each document
the positions of its words among them.  The distinct words meet in a shuffle by
word, where each is encoded once however often it occurs; the ids go back to
the chunks, which put them in the order of the words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category, ucd_3_2_0
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.llm.tables import stored

#: How the tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text in a chunk, about, and bytes of results handed on at once.
CHUNK_CHARS, PART_BYTES = 1 << 25, 1 << 23


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers; bytes of equal significance lie together."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 3)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _has_new_letters(text: str) -> bool:
    """Whether a text has letters, numbers or spaces that Unicode got after version 3.2.

    The tokenizer may be older than this library's patterns and split such a text
    in its own way, so it gets it whole, as one word.
    """
    return not text.isascii() and any(
        c > "\u021f" and ucd_3_2_0.category(c) == "Cn" and category(c)[0] in "LNZ" for c in set(text)
    )


class _Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _chunks(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows of two kinds: a chunk's documents with their word positions, and its distinct words of one bucket."""

    def chunk_rows(chunk: int, doc_ids: list, counts: list, places: list, words: _Numbers) -> Iterator[dict]:
        raw, numbers = [w.encode() for w in words], np.concatenate(places)
        words.clear()
        bucket = np.fromiter((crc32(w) % buckets for w in raw), np.int32, len(raw))
        order = np.lexsort((bucket, -np.bincount(numbers, minlength=len(raw))))  # frequent words first: small numbers pack well
        rank = np.empty(len(raw), np.uint32)
        rank[order] = np.arange(len(raw))
        packed = {"doc_ids": doc_ids, "counts": pack(np.array(counts)), "places": pack(rank[numbers]), "buckets": pack(bucket[order])}
        yield {"chunk": chunk} | packed
        listed = order[np.argsort(bucket[order], kind="stable")]
        starts = np.searchsorted(bucket[listed], np.arange(buckets + 1))
        for b in np.nonzero(np.diff(starts))[0]:
            joined = b"\xff".join(raw[k] for k in listed[starts[b] : starts[b + 1]])  # no UTF-8 text has this byte
            yield {"chunk": chunk, "bucket": int(b), "words": zstandard.compress(joined, 3)}

    schema = "chunk long, doc_ids array<long>, counts binary, places binary, buckets binary, bucket int, words binary"
    arrow = pa.schema([
        ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.binary()), ("places", pa.binary()),
        ("buckets", pa.binary()), ("bucket", pa.int32()), ("words", pa.binary()),
    ])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, chunk = regex.compile(SPLIT).findall, TaskContext.get().partitionId() << 32
        doc_ids, counts, places, words, chars = [], [], [], _Numbers(), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                found = [text] if _has_new_letters(text) else find(text)
                doc_ids.append(doc_id)
                counts.append(len(found))
                places.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                chars += sum(map(len, found))
                if chars > CHUNK_CHARS:
                    yield pa.RecordBatch.from_pylist(list(chunk_rows(chunk, doc_ids, counts, places, words)), arrow)
                    chunk, doc_ids, counts, places, words, chars = chunk + 1, [], [], [], _Numbers(), 0
        if doc_ids:
            yield pa.RecordBatch.from_pylist(list(chunk_rows(chunk, doc_ids, counts, places, words)), arrow)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(number, schema)


def _encode_words(words: DataFrame, ranks_path: str) -> DataFrame:
    """Ids of the words of each row; a task sees all rows of its buckets and encodes each distinct word once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            counts, ids = [], []
            for packed in batch.column(2).to_pylist():
                found = []
                for word in zstandard.decompress(packed).split(b"\xff"):
                    if (tokens := known.get(word)) is None:
                        tokens = known[word] = whole.encode_ordinary(word.decode())
                    found.append(tokens)
                counts.append(pack(np.fromiter(map(len, found), np.int64, len(found))))
                ids.append(pack(np.fromiter((t for tokens in found for t in tokens), np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                ["chunk", "bucket", "id_counts", "ids"],
            )

    return words.mapInArrow(encode, "chunk long, bucket int, id_counts binary, ids binary")


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, ids)`` of every document: token ids as little-endian unsigned 32-bit integers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and has no ids.  Repeated rows are returned as often as
    they come.  All executors must be able to read ``ranks_path``.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored(_chunks(docs, buckets), "word_chunks")
    words = chunks.where("bucket is not null").select("chunk", "bucket", "words").repartition(buckets, "bucket")
    encoded = _encode_words(words, ranks_path).groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "id_counts", "ids"))).alias("encoded")
    )
    texts = chunks.where("bucket is null").select("chunk", "doc_ids", "counts", "places", "buckets")

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                doc_ids, counts, places, bucket, encoded = (c[k].as_py() for c in batch.columns)
                id_counts = np.concatenate([unpack(x["id_counts"]) for x in encoded or []] or [np.zeros(0, np.uint32)])
                ids = np.concatenate([unpack(x["ids"]) for x in encoded or []] or [np.zeros(0, np.uint32)])
                listed = np.empty(len(id_counts), np.uint32)  # the words came back by bucket
                listed[np.argsort(unpack(bucket), kind="stable")] = np.arange(len(id_counts))
                starts, places = np.cumsum(id_counts, dtype=np.int64) - id_counts, listed[unpack(places)]
                at, some, size = 0, ([], []), 0
                for doc_id, count in zip(doc_ids, unpack(counts).tolist()):
                    here = places[at : at + count]
                    length, at = id_counts[here].astype(np.int64), at + count
                    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                    some[0].append(doc_id)
                    some[1].append(ids[np.repeat(starts[here], length) + within].astype("<u4").tobytes())
                    size += len(some[1][-1])
                    if size > PART_BYTES:
                        yield _rows(*some)
                        some, size = ([], []), 0
                yield _rows(*some)

    both = texts.join(encoded, "chunk", "left").select("doc_ids", "counts", "places", "buckets", "encoded")
    return both.mapInArrow(reassemble, "doc_id long, ids binary")


def _rows(doc_ids: list, ids: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, by joining the token-byte table of the tokenizer.

    The table has as many rows as the vocabulary, so each task keeps its own copy.
    """

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in batches:
            ids = (np.frombuffer(x.as_py(), "<u4").tolist() for x in batch.column(1))
            texts = pa.array([b"".join(map(token_bytes.__getitem__, x)) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(join_bytes, "doc_id long, ids binary, decoded binary")
