"""A Merkle tree over a document table: one digest for all of it, and a proof for every row.

The rows of each source are the leaves of a tree, and the sources' roots are the
leaves of the tree above.  Trees are cut into aligned blocks of a fixed number of
nodes.  A task builds the part of the tree over one block; the blocks' own roots
are the nodes of the next table, which is that much smaller, until one block
is left.  No task ever holds more than a block, however many rows a source has.

The tree is persistent: a row that was changed gives a version of its own,
which copies the nodes above the row and shares all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusflow.llm.tables import stored

#: Nodes that share a parent, and levels of the tree that one task builds over a block.
RUN, LEVELS = 3, 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _field(value: Column) -> Column:
    """The value's length in bytes and the value, ``-`` for null: no two rows give the same text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(**replaced: Column) -> Column:
    """Digest of a row's five fields; ``replaced`` gives other values for some of them."""
    return F.sha2(F.concat(*[_field(replaced.get(name, F.col(name))) for name in FIELDS]), 256)


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds ``place``, from 0 in ``order`` within each ``tree``, and ``size``, the number of the tree's rows.

    The rows are sorted by range over all tasks, and the counts of the ranges
    give each its start, so a tree may have any number of rows.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = stored(ranged.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "sorted_leaves")
    parts = placed.groupBy(tree, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(tree, "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("start"), F.sum("n").over(whole).alias("size"))
    return placed.join(starts, [tree, "part"]).select(*rows.columns, (F.col("row") + F.col("start")).alias("place"), "size")


def _built(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """Levels of the tree over one block, of a tree with ``size`` nodes: up to its root, or to the block's."""
    levels = [nodes]
    while size > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([digest(*below[k : k + RUN]) for k in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def _siblings(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """For each level below the top one, the digests before and after the node above ``place`` in its run."""
    for level in levels[:-1]:
        start = place - place % RUN
        yield "".join(level[start:place]), "".join(level[place + 1 : start + RUN])
        place //= RUN


def _version(node: str, path: list[tuple[str, str]]) -> str:
    """Root of the version in which ``node`` is at the end of ``path``: copies one node a level."""
    for before, after in path:
        node = digest(before, node, after)
    return node


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / RUN**height))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The blocks' own roots as nodes of the next table."""

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        (root,) = _built(rows["digest"].to_pylist(), size, height)[-1]
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "size": [-(-size // RUN**height)], "digest": [root]})

    narrow = _blocks(nodes.select("tree", "place", "size", "digest"), height)
    return stored(narrow.groupBy("tree", "block").applyInArrow(top, "tree string, place long, size long, digest string"), "block_roots")


PATHS = "tree string, place long, path array<struct<before:string,after:string>>, root string"


def _paths(nodes: DataFrame, height: int) -> DataFrame:
    """``(tree, place, path, root)``: the siblings on the way from each node to the root of its tree."""
    above = _above(_tops(nodes, height), height)

    def extend(rows: pa.Table, higher: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = _built(rows["digest"].to_pylist(), rows["size"][0].as_py(), height)
        rest, n = higher["path"][0].as_py(), rows.num_rows
        paths = [[{"before": b, "after": a} for b, a in _siblings(levels, k)] + rest for k in range(n)]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        root = pa.array(higher["root"].to_pylist() * n, pa.string())
        return pa.table({"tree": rows["tree"], "place": rows["place"], "path": pa.array(paths, kind), "root": root})

    blocks = _blocks(nodes.select("tree", "place", "size", "digest"), height)
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(extend, PATHS)


def _above(tops: DataFrame, height: int) -> DataFrame:
    """:func:`_paths` of the roots of blocks; a tree of one block has nothing above it."""
    if tops.where("size > 1").isEmpty():
        nothing = F.array().cast("array<struct<before:string,after:string>>")
        return tops.select("tree", "place", nothing.alias("path"), F.col("digest").alias("root"))
    return stored(_paths(tops, height), "block_paths")


def verify(docs: DataFrame, received_text: str, height: int = LEVELS) -> DataFrame:
    """Build the tree over ``docs`` and check a received copy of every text against it.

    ``docs`` has ``doc_id, source, lang, n_chars, text`` and a column
    ``received_text`` with the text as received; other columns are ignored.  Returns per
    row ``doc_id``, its ``leaf``, the ``subroot`` of its source, the ``root`` of all,
    ``proof_sha256`` (digest of the siblings on the way to the root),
    ``folded_root`` (what the received row and the siblings make of the root) and
    ``verified``, whether that is the root.

    Any field may be null, and a null source is a source of its own, before all others.
    Rows of a source are ordered by ``doc_id``, and those that repeat one by their
    digests; each row is a leaf.  An empty table has no rows and no root.  A block has ``height`` levels,
    which changes how the work is dealt out and not the result.
    """
    leaves = stored(
        docs.select(
            F.col("doc_id").cast("long"), _ordered("source").alias("tree"),
            leaf().alias("digest"), leaf(text=F.col(received_text)).alias("received"),
        ),
        "leaves",
    )
    nodes = stored(_numbered(leaves, "tree", ["doc_id", "digest", "received"]), "numbered_leaves")
    above = _above(_tops(nodes, height), height)
    subroots = above.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    sources = stored(_numbered(stored(subroots, "subroots"), "tree", ["source"]), "sources")
    upper = _paths(sources, height).join(sources, ["tree", "place"]).select(
        F.col("source").alias("tree"), F.col("path").alias("source_path"), F.col("root").alias("all_root")
    )
    above = above.join(upper, "tree").select(
        "tree", "place", F.concat("path", "source_path").alias("path"), F.col("root").alias("subroot"), F.col("all_root").alias("root")
    )

    def check(rows: pa.Table, higher: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        leaves, received = rows["digest"].to_pylist(), rows["received"].to_pylist()
        levels = _built(leaves, rows["size"][0].as_py(), height)
        rest = [(step["before"], step["after"]) for step in higher["path"][0].as_py()]
        subroot, root = higher["subroot"][0].as_py(), higher["root"][0].as_py()
        proofs, folded = [], []
        for place, node in enumerate(received):
            path = [*_siblings(levels, place), *rest]
            proofs.append(digest(*(before + after for before, after in path)))
            folded.append(_version(node, path))
        n = len(leaves)
        return pa.table({
            "doc_id": rows["doc_id"], "leaf": leaves, "subroot": [subroot] * n, "root": [root] * n, "proof_sha256": proofs,
            "folded_root": folded, "verified": [x == root for x in folded],
        })

    columns = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _blocks(nodes, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(check, columns)


def _ordered(column: str) -> Column:
    """A text that is never null and sorts as the column does, null first."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.lit("="), text), F.lit("-"))
