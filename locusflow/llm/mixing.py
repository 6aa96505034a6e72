"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order, followed by
the same queue once more.  A document's virtual finish time is the number of
words its source has sent by then, divided by the source's target.  Taking
documents in the order of finish times until the budget is spent gives every
source its target at the same pace.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusflow.llm.tables import WORD, stored

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Total of all targets as a share of all words, and most times that a source is used.
BUDGET, MOST = 1.5, 2
#: Ranges into which a queue and the finish times are cut for running sums.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    The budget is shared by weight.  No target exceeds ``MOST`` times the
    source's size; what is cut off is shared again by weight.  That settles at
    one level per unit of weight: with sources in the order in which they fill
    up, the highest level that any of them sees.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sources.withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
        .withColumn("most", (MOST * F.col("source_size")).cast("double"))
        .withColumn("left", BUDGET * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns ``doc_id, size`` (words; 0 for a null text),
    ``source_size, target`` (of its source) and ``taken``: 0, 1 or 2 times the
    size.  A null source is a source of its own, last in order.  Rows with the
    same ``doc_id`` and source count as one document.  The order of a queue
    depends on ``doc_id`` only, so reruns agree.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(
        docs.select("doc_id", "source", words.alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size")),
        "document_sizes",
    )
    queue = stored(_queued(sizes, weights), "mixing_queue")
    first, again = F.col("sent") / F.col("target"), (F.col("sent") + F.col("source_size")) / F.col("target")
    fits = _fits_budget(queue.where("size > 0").select("size", F.explode(F.array(first, again)).alias("finish")), sizes)
    times = F.when(F.col("size") > 0, fits(first).cast("long") + fits(again).cast("long")).otherwise(F.lit(0))
    return queue.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def _queued(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Each document with ``sent``: the words of its source's queue up to its own last one.

    A queue is cut into ranges of its random order.  Sums of whole ranges give
    each range's start, so no task needs more than one range of a source.
    """
    placed = sizes.withColumn("turn", F.xxhash64("doc_id", F.lit("mix")))
    placed = placed.withColumn("part", F.shiftrightunsigned("turn", 52).cast("int"))
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "part").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    p, s, t = placed.withColumn("within", F.sum("size").over(within)).alias("p"), starts.alias("s"), source_targets(parts, weights).alias("t")
    places = s.join(t, F.expr("s.source <=> t.source")).select("s.source", "part", "start", "source_size", "target")
    return p.join(places.alias("s"), F.expr("p.source <=> s.source AND p.part = s.part")).select(
        "doc_id", "size", "source_size", "target", (F.col("start") + F.col("within")).alias("sent")
    )


def _fits_budget(finishes: DataFrame, sizes: DataFrame) -> Callable[[Column], Column]:
    """Whether a finish time comes before the budget is spent, all sources taken together.

    Sums by range of finish times find the range in which the budget ends;
    only that range is then sorted.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    budget = BUDGET * total
    range_of = lambda finish: F.least(F.floor(finish * RANGES), F.lit(8 * RANGES))
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        finishes.groupBy(range_of(F.col("finish")).alias("range"))
        .agg(F.sum("size").alias("size"))
        .withColumn("total", F.sum("size").over(so_far))
        .where(F.col("total") > budget)
        .orderBy("range")
        .first()
    )
    if last is None:
        return lambda finish: F.lit(True)
    left = budget - (last["total"] - last["size"])
    in_order = Window.partitionBy("range").orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
    cut = (
        finishes.select("finish", "size", range_of(F.col("finish")).alias("range"))
        .where(F.col("range") == last["range"])
        .withColumn("total", F.sum("size").over(in_order))
        .where(F.col("total") <= left)
        .agg(F.max("finish"))
        .first()[0]
    )
    return lambda finish: (range_of(finish) < last["range"]) | (finish <= F.lit(-1.0 if cut is None else cut))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents that the mix takes, all columns kept; one taken twice is there twice.

    Documents without words take none of the budget and are all kept.
    """
    taken = mix(docs, weights).groupBy("doc_id").agg(F.max(F.expr("if(size = 0, 1, taken div size)")).alias("times"))
    whole = docs.select(F.struct("*").alias("doc"))  # no column of the documents can clash with those added here
    repeated = whole.join(taken.where("times > 0"), F.col("doc.doc_id") == F.col("doc_id"))
    return repeated.select("doc", F.explode(F.expr("sequence(1, int(times))"))).select("doc.*")
