"""Pairwise sample statistics from products of genotype tiles.

Comparing samples pair by pair at every locus would emit, for a locus called
in k samples, k*(k-1)/2 rows.  Instead the samples are dealt into tiles, and a
task that has two tiles adds up one small matrix for all their pairs while it
reads the loci.  Where tiles are few, the loci are hashed into groups as well,
and the matrices of the groups are added up.  All matrices are of bounded size,
however many samples and loci there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.operators.joins import broadcast_if_small
from locusflow.operators.samples import biallelic_genotypes, numbered_samples
from locusflow.session import stored

#: Samples in a tile, and cells (samples x loci) of a genotype matrix that is multiplied at a time, about.
TILE_SAMPLES, TILE_CELLS = 2048, 1_000_000
#: Tasks that the pairs are dealt out to, at least; rows of a matrix that are passed on together.
TASKS, STRIP = 24, 128
#: Pairs that are added up one by one at a time.
PAIRS = 2_000_000
#: Samples whose names may be broadcast to the pairs.
BROADCAST_MAX_SAMPLES = 1_000_000
#: A pair's sum holds the number of shared loci above these bits and the distance in them.  A product of
#: matrices in single precision has room for fewer.
BITS, PRODUCT_BITS = 32, 12
DISTANCES = np.abs(np.subtract.outer(np.arange(3), np.arange(3)))


class _TileSums:
    """Sums for all pairs of a sample of one tile and one of another."""

    def __init__(self, size: int, cells: int):
        self.total = np.zeros((size, size), np.int64)
        self.loci = min(max(cells // size, 1), (1 << PRODUCT_BITS - 1) - 1)  # of a product, so that its distances fit
        self.dense: list[tuple] = []

    def add(self, first: pa.ListArray, second: pa.ListArray) -> None:
        """Add loci, given by the ``row, g`` of their calls in each tile."""
        sizes = [side.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for side in (first, second)]
        starts = [np.cumsum(n) - n for n in sizes]
        (r1, g1), (r2, g2) = [[side.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1)] for side in (first, second)]
        pairs = sizes[0] * sizes[1]
        many = pairs > self.total.size // 256  # one by one, these would take longer than a product
        for at in np.flatnonzero(many):
            here = [slice(start[at], start[at] + n[at]) for start, n in zip(starts, sizes)]
            self.dense.append((r1[here[0]], g1[here[0]], r2[here[1]], g2[here[1]]))
            if len(self.dense) == self.loci:
                self.multiply()
        few = np.flatnonzero(~many)
        run = np.cumsum(pairs[few]) // PAIRS
        for part in np.split(few, np.flatnonzero(np.diff(run)) + 1):
            n = pairs[part]
            locus = np.repeat(part, n)
            place = np.arange(len(locus)) - np.repeat(np.cumsum(n) - n, n)
            left, right = starts[0][locus] + place // sizes[1][locus], starts[1][locus] + place % sizes[1][locus]
            np.add.at(self.total.reshape(-1), r1[left] * len(self.total) + r2[right], (1 << BITS) + DISTANCES[g1[left], g2[right]])

    def multiply(self) -> None:
        a, b = np.zeros((2, len(self.dense), 3, len(self.total)), np.float32)
        for locus, (r1, g1, r2, g2) in enumerate(self.dense):
            a[locus, g1, r1] = 1
            b[locus][:, r2] = (1 << PRODUCT_BITS) + DISTANCES[:, g2]
        found = (a.reshape(-1, len(self.total)).T @ b.reshape(-1, len(self.total))).astype(np.int64)
        self.total += (found >> PRODUCT_BITS << BITS) + (found & ((1 << PRODUCT_BITS) - 1))
        self.dense = []


def _tile_sums(size: int, cells: int):
    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _TileSums(size, cells)
        for batch in batches:
            sums.add(batch.column("first"), batch.column("second"))
        if sums.dense:
            sums.multiply()
        for row in range(0, size, STRIP):
            strip = sums.total[row : row + STRIP]
            if strip.any():
                yield pa.RecordBatch.from_pylist(
                    [{"low": key[1].as_py(), "high": key[2].as_py(), "strip": row, "sums": strip.tobytes()}], STRIPS
                )

    return add_up


STRIPS = pa.schema([("low", pa.int32()), ("high", pa.int32()), ("strip", pa.int32()), ("sums", pa.binary())])
PAIR_NUMBERS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("n_shared", pa.int64()), ("dist_sum", pa.int64())])


def _strip_pairs(tiles: int, size: int, min_shared: int, min_ibs: float):
    """The pairs of a strip, with the sums of all groups of loci."""

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, row = (k.as_py() for k in key)
        total = sum(np.frombuffer(part.as_py(), np.int64).reshape(-1, size) for batch in batches for part in batch.column("sums"))
        first, second = np.nonzero(total >> BITS >= max(min_shared, 1))
        n, dist = total[first, second] >> BITS, total[first, second] & ((1 << BITS) - 1)
        a, b = (first + row) * tiles + low, second * tiles + high
        wanted = ((n - dist / 2.0) / n >= min_ibs) & ((low != high) | (a < b))
        yield pa.RecordBatch.from_arrays([pa.array(x[wanted], t) for x, t in zip((a, b, n, dist), PAIR_NUMBERS.types)], schema=PAIR_NUMBERS)

    return add_up


def pair_sums(
    genotypes: DataFrame, tile_samples: int = TILE_SAMPLES, tile_cells: int = TILE_CELLS, min_shared: int = 1, min_ibs: float = 0.0
) -> DataFrame:
    """``sample_a < sample_b, n_shared, dist_sum`` (sum of ``|g_a - g_b|``) over shared loci.

    ``genotypes``: ``sample_id, chrom, pos, g`` with one row per sample and
    locus.  Pairs with fewer than ``min_shared`` shared loci or a lower identity
    by state than ``min_ibs`` are left out.
    """
    cells, names = numbered_samples(stored(genotypes.select("sample_id", "chrom", "pos", F.col("g").cast("int")), "genotypes"))
    samples = max(names.count(), 1)
    tiles = -(-samples // tile_samples)
    size, groups = -(-samples // tiles), -(-TASKS // (tiles * (tiles + 1) // 2))
    calls = F.collect_list(F.struct(F.floor(F.col("sample") / tiles).cast("int").alias("row"), "g")).alias("calls")
    by_tile = cells.repartition("chrom", "pos").groupBy("chrom", "pos", F.pmod("sample", F.lit(tiles)).alias("tile")).agg(calls)
    met = by_tile.groupBy("chrom", "pos").agg(F.collect_list(F.struct("tile", "calls")).alias("t"))
    both = lambda x, y: F.struct(x["tile"].alias("low"), y["tile"].alias("high"), x["calls"].alias("first"), y["calls"].alias("second"))
    pairs = F.flatten(F.transform("t", lambda x: F.transform(F.filter("t", lambda y: y["tile"] >= x["tile"]), lambda y: both(x, y))))
    group = F.pmod(F.xxhash64("chrom", "pos"), F.lit(groups)).cast("int").alias("grp")
    keys = ("grp", "low", "high")
    dealt = met.select(group, F.explode(pairs).alias("pair")).select("grp", "pair.*").where("low < high OR size(first) > 1")
    sums = dealt.repartition(2 * TASKS, *keys).groupBy(*keys).applyInArrow(_tile_sums(size, tile_cells), "low int, high int, strip int, sums binary")
    numbers = sums.groupBy("low", "high", "strip").applyInArrow(
        _strip_pairs(tiles, size, min_shared, min_ibs), "a int, b int, n_shared long, dist_sum long"
    )
    names = broadcast_if_small(names, BROADCAST_MAX_SAMPLES)
    first, second = (names.select(F.col("sample").alias(c), F.col("sample_id").alias(f"name_{c}")) for c in "ab")
    return numbers.join(first, "a").join(second, "b").select(
        F.least("name_a", "name_b").alias("sample_a"), F.greatest("name_a", "name_b").alias("sample_b"), "n_shared", "dist_sum"
    )


def sample_relatedness_ibs(records: DataFrame, manifest: DataFrame, min_shared: int = 1, min_ibs: float = 0.0) -> DataFrame:
    """``sample_a, sample_b, n_shared, ibs`` with ibs = mean of (2 - |g_a - g_b|) / 2 over shared loci."""
    sums = pair_sums(biallelic_genotypes(records, manifest), min_shared=min_shared, min_ibs=min_ibs)
    return sums.select(
        "sample_a",
        "sample_b",
        "n_shared",
        ((F.col("n_shared") - F.col("dist_sum") / 2.0) / F.col("n_shared")).alias("ibs"),
    )


def duplicate_sample_pairs(
    records: DataFrame, manifest: DataFrame, min_shared: int = 100, min_ibs: float = 0.98
) -> DataFrame:
    """Pairs with at least ``min_shared`` shared loci and IBS >= ``min_ibs``: likely one individual."""
    return sample_relatedness_ibs(records, manifest, max(min_shared, 1), min_ibs)
