"""Principal components of a samples-by-variants matrix that fits on no single machine.

The matrix is stored as one row per variant with its known cells, already
centred, so that an absent cell counts as 0.  A block of vectors over the
samples is multiplied by the matrix and its transpose until its leading
directions no longer move (subspace iteration, accelerated by the Chebyshev
recurrence where eigenvalues lie close together).  Each step reads the rows once
and shuffles one sum of vectors per task.  The vectors lie in the shared folder
in tiles of samples; only square matrices as wide as the block reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from locusflow.llm.files import map_array, put_array
from locusflow.operators.joins import broadcast_if_small
from locusflow.session import job_dir, stored

#: Vectors iterated besides those asked for; more of them converge in fewer steps.
EXTRA = 22
#: Samples whose numbers may be broadcast to the cells.
BROADCAST_MAX_SAMPLES = 1_000_000
#: Samples in a tile of vectors, tiles that a task keeps at a time, and cells that it multiplies at a time.
TILE, TILES_KEPT, CELLS = 16384, 32, 1 << 18
#: Steps end when this is left of the squared leading eigenvalue, near the rounding of doubles.
TOLERANCE, MAX_STEPS = 1e-13, 200


class _Vectors:
    """Vectors over the samples: the tiles in files, times a small matrix; random ones where there are no files.

    A file holds three blocks: the next vectors, those before them, and the matrix times those before them.
    """

    def __init__(self, folder: str, width: int, files: dict[int, str] | None = None, turn: np.ndarray | None = None, block: int = 0):
        self.folder, self.width, self.files, self.turn, self.block, self.kept = folder, width, files, turn, block, {}

    def read(self, number: int, block: int) -> np.ndarray:
        if number not in (self.files or {}):
            return np.zeros((TILE, self.width))
        size = len(self.turn)
        return map_array(self.folder, self.files[number])[:, block * size : (block + 1) * size] @ self.turn

    def tile(self, number: int) -> np.ndarray:
        if number not in self.kept:
            if len(self.kept) >= TILES_KEPT:
                self.kept.clear()
            if self.files is None:
                self.kept[number] = np.random.default_rng(number).normal(size=(TILE, self.width))
            else:
                self.kept[number] = self.read(number, self.block)
        return self.kept[number]


def _parts(column: pa.Array) -> Iterator[tuple[slice, list]]:
    """The rows of ``cells`` in runs of bounded size: their place, and for each tile of samples ``row, sample, x``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    ends, flat = np.cumsum(sizes), column.flatten()
    samples, x = (flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    first = 0
    while first < len(sizes):
        start = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, start + CELLS, side="right")))
        here = slice(start, ends[last - 1])
        row, tile = np.repeat(np.arange(last - first), sizes[first:last]), samples[here] // TILE
        tiles = [(int(t), at) for t in np.unique(tile) for at in [np.flatnonzero(tile == t)]]
        yield slice(first, last), [(t, row[at], samples[here][at] % TILE, x[here][at]) for t, at in tiles]
        first = last


def _images(rows: int, parts: list, vectors: _Vectors, width: int) -> np.ndarray:
    """The matrix rows times the vectors."""
    total = np.zeros((rows, width))
    for tile, row, sample, x in parts:
        v = vectors.tile(tile)
        for j in range(width):
            total[:, j] += np.bincount(row, x * v[sample, j], rows)
    return total


def _moved(rows: DataFrame, vectors: _Vectors, width: int, damped: float) -> tuple[dict[int, str], np.ndarray]:
    """Vectors times the matrix and its transpose: the file of each tile, and the inner products of all vectors.

    Those are the vectors before and after, and the next ones, in which directions
    of eigenvalues up to ``damped`` do not grow.
    """
    folder = vectors.folder

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        packed = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["tile", "v"]
        )
        for batch in batches:
            for place, parts in _parts(batch.column(0)):
                images = _images(place.stop - place.start, parts, vectors, width)
                for tile, row, sample, x in parts:
                    total = sums.setdefault(tile, np.zeros((TILE, width)))
                    for j in range(width):
                        total[:, j] += np.bincount(sample, x * images[row, j], TILE)
                if len(sums) > TILES_KEPT:
                    yield packed()
                    sums.clear()
        yield packed()

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tile, name = np.zeros((TILE, width)), key[0].as_py(), uuid.uuid4().hex
        for batch in batches:
            for part in batch.column("v"):
                total += np.frombuffer(part.as_py()).reshape(TILE, width)
        before = vectors.tile(tile)
        following = total - damped / 2 * before - damped**2 / 16 * vectors.read(tile, 1)
        put_array(folder, name, np.hstack([following, before, total]))
        both = np.hstack([before, total, following])
        yield pa.RecordBatch.from_arrays([pa.array([tile]), pa.array([name]), pa.array([(both.T @ both).tobytes()])], ["tile", "name", "products"])

    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism  # each task adds up its rows before the shuffle
    sums = rows.select("cells").coalesce(tasks).mapInArrow(multiply, "tile long, v binary")
    found = sums.groupBy("tile").applyInArrow(add_up, "tile long, name string, products binary").collect()
    products = sum((np.frombuffer(r["products"]).reshape(3 * width, -1) for r in found), np.zeros((3 * width, 3 * width)))
    return {r["tile"]: r["name"] for r in found}, products


def _orthonormal(gram: np.ndarray) -> np.ndarray:
    """The matrix that makes vectors with these inner products orthonormal; dependent ones become 0."""
    values, turned = np.linalg.eigh(gram)
    kept = values > max(values[-1], 0) * 1e-14
    return turned * np.where(kept, 1 / np.sqrt(np.where(kept, values, 1)), 0)


def row_components(rows: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """:func:`principal_components` of stored rows ``variant, cells``, where cells are ``(sample int, x double)``.

    Samples are numbered from 0.  Scores are returned for all numbers of a tile, also those without cells.
    """
    spark, width = rows.sparkSession, k + EXTRA
    vectors, damped = _Vectors(job_dir(spark, "pca_vectors"), width), 0.0
    for step in range(MAX_STEPS):
        files, products = _moved(rows, vectors, width, damped)
        inner, squared, following = products[:width, width : 2 * width], products[width : 2 * width, width : 2 * width], products[2 * width :, 2 * width :]
        values, turned = np.linalg.eigh((inner + inner.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        left = np.einsum("ij,ik,kj->j", turned, squared, turned) - values**2
        if step and (left[:k] <= TOLERANCE * max(values[0], 0) ** 2).all():
            break
        vectors = _Vectors(vectors.folder, width, files, _orthonormal(following))
        damped = max(values[-1], 0.0) if step else 0.0  # the first vectors are not orthonormal

    found = values[:k] > max(values[0], 0) * 1e-12
    narrow = turned[:, :k] * np.where(found, 1 / np.sqrt(np.where(found, values[:k], 1)), 0)
    scores = _Vectors(vectors.folder, k, files, narrow, block=2)
    before = np.eye(width) if vectors.turn is None else vectors.turn
    last = _Vectors(vectors.folder, k, vectors.files, before @ narrow)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.column(0).to_pylist():
                at = pa.array(np.arange(TILE) + tile * TILE, pa.int32())
                yield pa.RecordBatch.from_arrays([at, pa.array(list(scores.tile(tile)), pa.list_(pa.float64()))], ["sample", "v"])

    def image(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, parts in _parts(batch.column(1)):
                v = _images(place.stop - place.start, parts, last, k)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(place.start, len(v)), pa.array(list(v), pa.list_(pa.float64()))], ["variant", "v"])

    scored = spark.createDataFrame([(t,) for t in files], "tile long").mapInArrow(read, "sample int, v array<double>")
    largest = scored.agg(*[F.max_by(F.col("v")[j], F.abs(F.col("v")[j])).alias(f"s{j}") for j in range(k)]).first()
    signs = F.array(*[F.lit(-1.0 if (s or 0) < 0 else 1.0) for s in largest])
    turn = lambda df: df.withColumn("v", F.zip_with("v", signs, lambda a, b: a * b))
    variant = StructType([rows.schema["variant"]]).add("v", ArrayType(DoubleType()))
    return turn(rows.select("variant", "cells").mapInArrow(image, variant)), turn(scored)


def principal_components(cells: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The ``k`` leading principal axes and the samples' scores on them.

    ``cells`` has one row per known cell, ``sample, variant, x``.  Returns
    ``(variant, v)`` with unit-length axes and ``(sample, v)`` with scores; ``v``
    holds ``k`` doubles.  Each axis points so that the score largest in magnitude
    is positive.  Where the matrix has fewer than ``k`` directions, the rest of
    the entries is 0.  No cells give no rows.
    """
    samples = stored(cells.select("sample").distinct(), "pca_samples")
    schema = StructType([*samples.schema]).add("number", IntegerType())
    numbers = stored(samples.rdd.zipWithIndex().map(lambda row: (row[0][0], row[1])).toDF(schema), "pca_samples")
    cell = F.struct(F.col("number").alias("sample"), F.col("x").cast("double").alias("x"))
    numbered = cells.join(broadcast_if_small(numbers, BROADCAST_MAX_SAMPLES), "sample")
    axes, scores = row_components(stored(numbered.groupBy("variant").agg(F.collect_list(cell).alias("cells")), "pca_rows"), k)
    return axes, numbers.join(scores.withColumnRenamed("sample", "number"), "number").select("sample", "v")
