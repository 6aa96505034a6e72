"""Position-ordered operators without a window over a whole contig.

A window partitioned by contig alone would send a contig's every row to one
task, and one contig can hold a large share of all calls.  These operators
work in fixed blocks of the coordinate axis instead:

1. rows are windowed per ``(contig, block)``, which bounds a task's input by
   the block width;
2. a small table with one row per block carries what crosses block borders
   (the last position, the furthest span end, the last island start), and a
   window over that table - one row per block, not per call - fills in the
   cross-block part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000_000


def _block(c, size: int = BLOCK):
    return F.floor(F.col(c) / size).cast("long")


def nearest_site(loci: DataFrame, sites: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each ``(chrom, pos)`` of ``loci``, the nearest ``pos`` of ``sites`` on the same contig.

    Ties go to the smaller position; ``nearest_pos`` and ``distance`` are null
    when the contig has no site.  Within a block, the closest site at or below
    and at or above each locus come from running windows; loci whose block has
    no such site take the nearest block border value from the per-block table.
    """
    s = sites.select("chrom", "pos").distinct().withColumn("b", _block("pos", block))
    q = loci.select("chrom", "pos").withColumn("b", _block("pos", block))

    per_block = s.groupBy("chrom", "b").agg(F.min("pos").alias("kmin"), F.max("pos").alias("kmax"))
    q_blocks = q.select("chrom", "b").distinct()
    blocks = q_blocks.join(per_block, ["chrom", "b"], "full")
    # A frame that runs to the end of its partition is computed anew for every
    # row, so what lies ahead is found by running windows in descending order.
    before = (Window.unboundedPreceding, -1)
    carry = blocks.select(
        "chrom",
        "b",
        F.max("kmax").over(Window.partitionBy("chrom").orderBy("b").rowsBetween(*before)).alias("prev_block_max"),
        F.min("kmin").over(Window.partitionBy("chrom").orderBy(F.desc("b")).rowsBetween(*before)).alias("next_block_min"),
    )

    both = q.select("chrom", "b", "pos", F.lit(0).alias("is_site")).unionByName(
        s.select("chrom", "b", "pos", F.lit(1).alias("is_site"))
    )
    up = Window.partitionBy("chrom", "b").orderBy(F.asc("pos"), F.desc("is_site"))
    down = Window.partitionBy("chrom", "b").orderBy(F.desc("pos"), F.desc("is_site"))
    to_here = (Window.unboundedPreceding, 0)
    site_pos = F.when(F.col("is_site") == 1, F.col("pos"))
    local = both.select(
        "chrom",
        "b",
        "pos",
        "is_site",
        F.last(site_pos, ignorenulls=True).over(up.rowsBetween(*to_here)).alias("lo"),
        F.last(site_pos, ignorenulls=True).over(down.rowsBetween(*to_here)).alias("hi"),
    ).where(F.col("is_site") == 0)

    r = local.join(carry, ["chrom", "b"], "left")
    lo = F.coalesce("lo", "prev_block_max")
    hi = F.coalesce("hi", "next_block_min")
    d_lo = F.col("pos") - lo
    d_hi = hi - F.col("pos")
    nearest = F.when(lo.isNull(), hi).when(hi.isNull(), lo).when(d_lo <= d_hi, lo).otherwise(hi)
    return r.select(
        "chrom", "pos", nearest.alias("nearest_pos"), F.abs(F.col("pos") - nearest).alias("distance")
    )


def consecutive_gaps(loci: DataFrame, block: int = BLOCK) -> DataFrame:
    """``chrom, n_gaps, min_gap, max_gap, mean_gap`` over sorted distinct positions.

    Gaps inside a block come from ``lag`` within the block; the gap into each
    block from the previous non-empty block comes from the per-block table.
    """
    p = loci.select("chrom", "pos").distinct().withColumn("b", _block("pos", block))
    w = Window.partitionBy("chrom", "b").orderBy("pos")
    inner = p.select("chrom", (F.col("pos") - F.lag("pos").over(w)).alias("gap")).where(F.col("gap").isNotNull())
    per_block = p.groupBy("chrom", "b").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    wb = Window.partitionBy("chrom").orderBy("b")
    border = per_block.select("chrom", (F.col("first") - F.lag("last").over(wb)).alias("gap")).where(
        F.col("gap").isNotNull()
    )
    gaps = inner.unionByName(border)
    return gaps.groupBy("chrom").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
    )


def islands(spans: DataFrame, keys, max_gap: int = 0, block: int = BLOCK) -> DataFrame:
    """Merge spans ``[start, end]`` into islands per ``keys``.

    A span joins the island before it when ``start <= furthest end so far +
    max_gap`` (``max_gap=0``: the spans share a base).  Returns
    ``*keys, start_pos, end_pos, n`` where ``n`` sums the input column ``n``.

    Level 1 merges within each ``(keys, block of start)``.  Within a block the
    islands are disjoint and sorted, so only a prefix of a block's islands can
    join islands of earlier blocks; which ones, and which island they join,
    follows from a running maximum over the per-block table.
    """
    keys = list(keys)
    s = spans.withColumn("b", _block("start", block))
    # Level 1: islands inside each block.
    w = Window.partitionBy(*keys, "b").orderBy("start", "end")
    reach = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("_new", F.when(reach.isNull() | (F.col("start") > reach + max_gap), 1).otherwise(0))
    s = s.withColumn("_isl", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = s.groupBy(*keys, "b", "_isl").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")
    )
    # Level 2: one row per block; reach of all earlier blocks, and the start of
    # the island that is open at the end of each earlier block.
    wl = Window.partitionBy(*keys, "b").orderBy(F.col("start").desc())
    last_in_block = local.withColumn("_r", F.row_number().over(wl)).where(F.col("_r") == 1).select(
        *keys, "b", F.col("start").alias("last_start"), F.col("end").alias("block_end")
    )
    wb = Window.partitionBy(*keys).orderBy("b")
    before = F.max("block_end").over(wb.rowsBetween(Window.unboundedPreceding, -1))
    blocks = last_in_block.withColumn("reach_before", before)
    # The last island of a block continues an earlier chain when its start is
    # within reach; then the chain start is inherited from earlier blocks.
    blocks = blocks.withColumn(
        "_own",
        F.when(
            F.col("reach_before").isNull() | (F.col("last_start") > F.col("reach_before") + max_gap),
            F.col("last_start"),
        ),
    )
    blocks = blocks.withColumn(
        "chain_before", F.last("_own", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*keys, "b", "reach_before", "chain_before")
    joined = local.join(blocks, [*keys, "b"], "left")
    continues = F.col("reach_before").isNotNull() & (F.col("start") <= F.col("reach_before") + max_gap)
    labelled = joined.withColumn("island", F.when(continues, F.col("chain_before")).otherwise(F.col("start")))
    return labelled.groupBy(*keys, "island").agg(
        F.min("start").alias("start_pos"), F.max("end").alias("end_pos"), F.sum("n").alias("n")
    ).drop("island")


def merged_variant_intervals(records: DataFrame) -> DataFrame:
    """``chrom, start_pos, end_pos, n_records``: overlapping reference spans merged per contig.

    Distinct records are first reduced to one row per ``(chrom, start)``
    (furthest end, record count), so a locus called in thousands of files is
    one row before any window.
    """
    from locusflow.sources.records import unique_records

    recs = unique_records(records.where(F.col("pos").isNotNull()), "chrom", "pos", "ref")
    spans = recs.groupBy("chrom", F.col("pos").alias("start")).agg(
        F.max(F.col("pos") + F.char_length("ref") - 1).alias("end"), F.count(F.lit(1)).alias("n")
    )
    return islands(spans, ["chrom"], 0).withColumnRenamed("n", "n_records")


def snp_clusters(records: DataFrame, max_gap: int = 10, min_size: int = 3) -> DataFrame:
    """Runs of single-base variant positions, consecutive gaps <= ``max_gap``, per file and contig."""
    snv = records.where(
        F.col("pos").isNotNull() & (F.char_length("ref") == 1) & (F.char_length("alt") == 1)
    ).select("file_path", "chrom", "pos").distinct()
    spans = snv.select("file_path", "chrom", F.col("pos").alias("start"), F.col("pos").alias("end"), F.lit(1).alias("n"))
    found = islands(spans, ["file_path", "chrom"], max_gap)
    return found.where(F.col("n") >= min_size).select(
        "file_path", "chrom", "start_pos", "end_pos", F.col("n").cast("long").alias("n_positions")
    )
