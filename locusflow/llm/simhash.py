"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has eight segments of eight bits, seen as a ring.  If two
fingerprints differ in at most ``max_bits`` bits, then there is a segment from
which every chain of ``n`` consecutive segments differs in at most
``n * max_bits / 8`` bits (the pigeonring principle).  The short chains leave
few segments that may differ at all, so the equal ones serve as join keys; the
longer chains prune what shares a key before the full distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.llm.components import connected_components
from locusflow.llm.groups import member_lists
from locusflow.llm.tables import stored

SEGMENTS = 8
#: The chain length up to which segments become join keys.
KEY_CHAIN = 5
#: Shingles whose bits are counted at once, which bounds the memory for long texts.
BLOCK = 1 << 16
#: Distinct fingerprints with the same key that a task compares at once, about.
LIST_SIZE = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included, as a signed integer.

    A-Z is lower-cased; words are runs of characters other than ASCII white
    space.  A text with fewer words than a shingle has one shingle of all its
    words; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # for bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    width = min(shingle_words, len(words))
    starts = (ends - size)[: len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())), np.uint64, len(starts)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint long)`` of every document, one row per input row."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, fingerprint long"
    )


def key_masks(max_bits: int) -> list[int]:
    """Masks of the segments that must be equal in some chain that starts at the first segment.

    A chain of ``n`` segments leaves at least ``n - n * max_bits // 8`` of them
    equal.  Every way to meet this for all chains up to ``KEY_CHAIN`` gives a mask.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    least = [n - n * max_bits // SEGMENTS for n in range(KEY_CHAIN + 1)]
    return [
        sum(0xFF << (8 * (SEGMENTS - 1 - s)) for s in chosen)
        for chosen in combinations(range(KEY_CHAIN), least[-1])
        if all(sum(s < n for s in chosen) >= least[n] for n in range(KEY_CHAIN + 1))
    ]


def chain_links(ring: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect fingerprints (unsigned, the chain's first segment on top) as all close pairs would.

    Breadth-first search: each fingerprint is compared with those not reached
    yet, so a dense group costs few comparisons and yields one link for each member.
    """
    rest = ring
    while rest.size:
        front, rest = [rest[0]], rest[1:]
        while front and rest.size:
            here = front.pop()
            near = np.arange(rest.size)
            for n in (KEY_CHAIN, KEY_CHAIN + 1, SEGMENTS):
                differing = np.bitwise_count((rest[near] ^ here) >> np.uint64(64 - 8 * n))
                near = near[differing <= n * max_bits // SEGMENTS]
            if near.size:
                yield here, rest[near]
                front.extend(rest[near])
                rest = np.delete(rest, near)


def close_fingerprints(prints: DataFrame, max_bits: int, list_size: int = LIST_SIZE) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values, all within ``max_bits`` bits.

    Not every close pair is returned, but those returned connect the same
    fingerprints.  Those that share a key are compared in arrays of about
    ``list_size`` fingerprints at most.
    """
    top = [m - (1 << 64) if m >> 63 else m for m in key_masks(max_bits)]
    turned = F.expr("shiftleft(fingerprint, 8 * start) | shiftrightunsigned(fingerprint, 64 - 8 * start)")
    groups = (
        prints.select("fingerprint", F.explode(F.array(*map(F.lit, range(SEGMENTS)))).alias("start"))
        .select("start", F.when(F.col("start") == 0, F.col("fingerprint")).otherwise(turned).alias("ring"))
        .select("start", "ring", F.explode(F.array(*[F.lit(m).cast("long") for m in top])).alias("mask"))
        .withColumn("key", F.col("ring").bitwiseAND(F.col("mask")))
    )
    lists = member_lists(groups, ["start", "mask", "key"], F.col("ring"), F.lit(1), list_size).select("start", F.col("members").alias("rings"))

    def link(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            left, right = [], []
            for start, rings in zip(batch.column(0).to_pylist(), batch.column(1)):
                back = lambda x: (x >> np.uint64(8 * start) | x << np.uint64(64 - 8 * start)) if start else x
                for here, near in chain_links(rings.values.to_numpy().view(np.uint64), max_bits):
                    left.append(np.full(near.size, back(here)))
                    right.append(back(near))
            if left:
                ends = [np.concatenate(x).astype(np.uint64).view(np.int64) for x in (left, right)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    return lists.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached over fingerprints at most
    ``max_bits`` bits apart.  Texts without words have fingerprint zero and are
    linked like any other.  Repeated rows are returned as often as they come; an
    empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_groups")
    ends = {
        end: first.select(F.col("fingerprint").alias(end), F.col("first_id").alias(f"{end}_id")) for end in ("a", "b")
    }
    links = close_fingerprints(first, max_bits).join(ends["a"], "a").join(ends["b"], "b")
    groups = connected_components(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    named = first.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents that are the first (smallest ``doc_id``) of their near-duplicate group, all columns kept."""
    kept = near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
