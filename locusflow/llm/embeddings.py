"""Near-duplicate vectors by tiled comparison in principal-axis order.

Vectors are turned onto the principal axes of the table, so that the leading
coordinates hold most of their length.  Tiles of vectors are compared pairwise:
products of the leading coordinates come first, the rest is bounded by the
norms of the remaining ones, and rows that cannot reach the threshold are left.

Each tile is written once to the shared folder.  Only the names of tiles are
shuffled, so disk grows with the number of vectors, not of tile pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusflow.llm.components import connected_components
from locusflow.llm.files import map_array, put_array
from locusflow.llm.tables import stored
from locusflow.session import job_dir

#: Vectors in a tile, about; a task holds two tiles and the products of their vectors.
TILE_ROWS = 2048
#: Cosines this close to the threshold are computed again from the vectors as given.
ROUNDING = 1e-9
#: More than what single precision can take off a product of unit vectors.
SINGLE_ROUNDING = 1e-4
#: Blocks of tiles whose links are added up together, at least, and tiles in a block, at most, when there are more.
BLOCKS, BLOCK_TILES = 32, 64
LINKS = "first_id long, n_links long, other long"


def usable(vector: str) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; first by their largest entry, so that squares neither overflow nor vanish."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Axes of the unit vectors in ``embedding``, the one with most of their length first, as columns."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            x = unit(matrix(batch.column(0)))
            total += x.T @ x
        at = np.arange(dims * dims, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("embedding").mapInArrow(products, "at int, value double").groupBy("at").agg(F.sum("value"))
    moments = np.zeros(dims * dims)
    for at, value in sums.collect():  # dims x dims numbers, whatever the number of vectors
        moments[at] = value
    return np.linalg.eigh(moments.reshape(dims, dims))[1][:, ::-1]


def _bounded(u: np.ndarray) -> np.ndarray:
    """Leading half of the coordinates and the norm of the others: products of these are never below the cosines."""
    lead = ceil(u.shape[1] / 2)
    return np.column_stack([u[:, :lead], np.sqrt((u[:, lead:] ** 2).sum(axis=1))]).astype(np.float32)


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    u, v = unit(a) @ axes, unit(b) @ axes
    possible = _bounded(u) @ _bounded(v).T >= threshold - SINGLE_ROUNDING
    rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    cosines = u[rows] @ v[columns].T
    i, j = np.nonzero(cosines >= threshold - ROUNDING)
    sure = cosines[i, j] >= threshold + ROUNDING
    i, j = rows[i], columns[j]
    for k in np.nonzero(~sure)[0]:
        x, y = a[i[k]], b[j[k]]
        sure[k] = (x @ y) / (np.sqrt(x @ x) * np.sqrt(y @ y)) >= threshold
    return i[sure], j[sure]


def forest(i: np.ndarray, j: np.ndarray, nodes: int) -> np.ndarray:
    """For each of ``nodes``, the smallest node that links ``i``-``j`` lead to."""
    lowest = np.arange(nodes)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, i, before[j])
        np.minimum.at(lowest, j, before[i])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links of every vector to all others with cosine ``threshold`` or more.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per input row: ``vec_id``; ``n_links``, the other vectors
    linked directly, copies counted; ``component_id``, the smallest ``vec_id``
    reachable by links; and ``kept``, true for the one vector that stands for
    its component.  Vectors link only with those of the same length; those that
    are null, zero, or hold null or non-finite components link with nothing.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    found = given.where(usable("embedding"))
    distinct = stored(found.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct_vectors")
    lengths = [row["dims"] for row in distinct.select(F.size("embedding").alias("dims")).distinct().orderBy("dims").collect()]
    found = spark.createDataFrame([], LINKS)
    for dims in lengths:
        same = distinct.where(F.size("embedding") == dims)
        axes = principal_axes(same, dims)
        folder = job_dir(spark, "vectors")
        tiles = stored(_tiles(same, axes, tile_rows, folder), "vector_tiles")
        found = found.union(stored(_compare(tiles, axes, threshold, folder), "vector_links"))

    links = found.where("other is not null").select(F.col("first_id").alias("a"), F.col("other").alias("b"))
    counts = found.where("other is null").groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    rated = distinct.join(counts, "first_id", "left").join(groups, "first_id", "left").select(
        "embedding",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    return given.join(rated, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _tiles(distinct: DataFrame, axes: np.ndarray, tile_rows: int, folder: str) -> DataFrame:
    """Neighbours along the first principal axis written together to ``folder``: name, block and range on the axis."""
    first = list(axes[:, 0])
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    along = F.aggregate(F.zip_with("embedding", F.array(*map(F.lit, map(float, first))), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / norm
    placed = distinct.withColumn("along", F.when((norm > 0) & (norm < float("inf")), along).otherwise(0.0))
    n = ceil(distinct.count() / tile_rows)
    cuts = placed.approxQuantile("along", [k / n for k in range(1, n)], 0.1 / n) if n > 1 else []

    blocks = max(BLOCKS, ceil(n / BLOCK_TILES))

    def pack(rows: pa.Table) -> pa.Table:
        out = []
        for at in range(0, len(rows), tile_rows):
            part, name = rows.slice(at, tile_rows), uuid.uuid4().hex  # a task that runs again writes other files
            along = part["along"].to_numpy()
            put_array(folder, f"{name}-vectors", matrix(part["embedding"].combine_chunks()))
            put_array(folder, f"{name}-ids", np.stack([part["first_id"].to_numpy(), part["copies"].to_numpy()]))
            out.append({"tile": name, "block": part["tile"][0].as_py() * blocks // n, "low": along.min(), "high": along.max()})
        return pa.Table.from_pylist(out)

    tile = F.lit(0)
    if cuts:
        tile = F.aggregate(F.array(*map(F.lit, sorted(cuts))), F.lit(0), lambda n, cut: n + (F.col("along") > cut).cast("int"))
    return placed.withColumn("tile", tile).groupBy("tile").applyInArrow(
        pack, "tile string, block long, low double, high double"
    )


def _compare(tiles: DataFrame, axes: np.ndarray, threshold: float, folder: str) -> DataFrame:
    """``(first_id, n_links, null)`` counts of each pair of blocks and ``(first_id, null, other)`` links that connect the same."""
    reach = sqrt(max(0.0, 2 - 2 * threshold)) + ROUNDING  # unit vectors further apart have a smaller cosine
    cell = lambda x: F.floor(F.col(x) / reach)
    ranges = tiles.select("*", F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    nearby = ranges.select(
        *[F.col(c).alias(f"other_{c}") for c in tiles.columns],
        F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("cell"),
    )
    pairs = (
        ranges.join(nearby, "cell")
        .where((F.col("tile") <= F.col("other_tile")) & (F.col("other_low") - F.col("high") <= reach) & (F.col("low") - F.col("other_high") <= reach))
        .select(F.least("block", "other_block").alias("a"), F.greatest("block", "other_block").alias("b"), "tile", "other_tile")
    )
    together = pairs.groupBy("a", "b").agg(F.collect_set(F.struct("tile", "other_tile")).alias("pairs")).select("pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in batch.column(0):
                yield _links(sorted((p["tile"], p["other_tile"]) for p in pairs.as_py()), axes, threshold, folder)

    # The rows are names only, so their size does not tell Spark how much work they are.
    return together.repartition(8 * tiles.sparkSession.sparkContext.defaultParallelism).mapInArrow(compare, LINKS)


def _links(pairs: list[tuple[str, str]], axes: np.ndarray, threshold: float, folder: str) -> pa.RecordBatch:
    """Compares pairs of tiles, two in memory at a time, and adds up the links of each vector."""
    names = sorted({name for pair in pairs for name in pair})
    labels = [np.array(map_array(folder, f"{name}-ids")) for name in names]
    start = dict(zip(names, np.cumsum([0, *(x.shape[1] for x in labels)])))
    ids, copies = np.hstack(labels)
    linked, hooks, held = np.zeros(len(ids), np.int64), [], None
    for tile, other in pairs:
        if tile != held:
            x, held = np.array(map_array(folder, f"{tile}-vectors")), tile
        y = x if other == tile else np.array(map_array(folder, f"{other}-vectors"))
        i, j = close_pairs(x, y, axes, threshold)
        if other == tile:
            i, j = i[i < j], j[i < j]
        np.add.at(linked, i + start[tile], copies[j + start[other]])
        np.add.at(linked, j + start[other], copies[i + start[tile]])
        lowest = forest(i, j + len(x), len(x) + len(y)) if other != tile else forest(i, j, len(x))
        hooked = np.flatnonzero(lowest != np.arange(len(lowest)))
        place = np.concatenate([np.arange(len(x)) + start[tile], np.arange(len(y)) + start[other]])
        hooks.append(np.stack([place[hooked], place[lowest[hooked]]]))
    lowest, some = forest(*np.hstack(hooks), len(ids)), np.flatnonzero(linked)
    hooked = some[lowest[some] != some]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([ids[some], ids[hooked]])),
            pa.array([*linked[some].tolist(), *[None] * len(hooked)], pa.int64()),
            pa.array([*[None] * len(some), *ids[lowest[hooked]].tolist()], pa.int64()),
        ],
        ["first_id", "n_links", "other"],
    )
