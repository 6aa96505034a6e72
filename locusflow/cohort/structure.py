"""Population structure, imputation and linkage pruning over per-sample genotypes.

Genotypes are ``sample_id, chrom, pos, g`` (alternate allele count 0/1/2 of a
sample's first biallelic single-base call at a locus, see
``biallelic_genotypes``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusflow.cohort.components import principal_components
from locusflow.functions.vcf import alt_allele_count, genotype_missing, genotype_parts
from locusflow.operators.joins import broadcast_if_small
from locusflow.operators.samples import biallelic_genotypes, sample_calls
from locusflow.session import stored


def standardized_genotypes(genotypes: DataFrame) -> DataFrame:
    """Add ``z = (g - 2p) / sqrt(2p(1-p))`` per locus; loci with one allele only are dropped."""
    stats = genotypes.groupBy("chrom", "pos").agg((F.avg("g") / 2).alias("p"))
    joined = genotypes.join(stats.where((F.col("p") > 0) & (F.col("p") < 1)), ["chrom", "pos"])
    return joined.withColumn("z", (F.col("g") - 2 * F.col("p")) / F.sqrt(2 * F.col("p") * (1 - F.col("p"))))


def _component_scores(records: DataFrame, manifest: DataFrame, k: int) -> DataFrame:
    genotypes = standardized_genotypes(stored(biallelic_genotypes(records, manifest), "genotypes"))
    cells = genotypes.select(F.col("sample_id").alias("sample"), F.struct("chrom", "pos").alias("variant"), F.col("z").alias("x"))
    return principal_components(stored(cells, "genotypes"), k)[1]


def genotype_pca(records: DataFrame, manifest: DataFrame, k: int = 4) -> DataFrame:
    """``sample_id, pc1..pc<k>``: scores on the principal components of the standardized genotypes.

    A missing genotype counts as the locus mean.  Samples without a genotype at
    a locus where the cohort varies are left out.
    """
    scores = _component_scores(records, manifest, k)
    return scores.select(F.col("sample").alias("sample_id"), *[F.col("v")[j].alias(f"pc{j + 1}") for j in range(k)])


def sample_clusters(records: DataFrame, manifest: DataFrame, k: int = 3, n_pcs: int = 4, seed: int = 11) -> DataFrame:
    """``sample_id, cluster``: k-means on the leading principal components."""
    scores = _component_scores(records, manifest, n_pcs).select(
        F.col("sample").alias("sample_id"), array_to_vector("v").alias("features")
    )
    if len(scores.take(2)) < 2:
        return scores.select("sample_id", F.lit(0).alias("cluster"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scores)
    return model.transform(scores).select("sample_id", F.col("cluster").cast("int"))


def genotype_imputation(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Missing genotypes filled with the most likely genotype at the site's cohort frequency.

    For each variant ``(chrom, pos, ref, alt)`` the alternate allele frequency
    ``af`` is taken from all called genotypes of the cohort; a missing call
    gets dosage ``2 * af`` and the genotype (``0/0``, ``0/1`` or ``1/1``)
    with the highest Hardy-Weinberg probability.  Sites without any call
    give no imputation.  One row per missing call: ``record_id, idx,
    sample_id, chrom, pos, ref, alt, af, dosage, imputed_gt``.
    """
    variant = ("chrom", "pos", "ref", "alt")
    calls = sample_calls(records.where(F.col("pos").isNotNull()), ("GT",), variant, manifest, how="left")
    calls = calls.withColumn("_missing", genotype_missing("gt")).withColumn(
        "_an", F.when(~F.col("_missing"), F.size(genotype_parts("gt"))).otherwise(0)
    ).withColumn("_ac", F.coalesce(alt_allele_count("gt"), F.lit(0)))
    site = calls.groupBy(*variant).agg(F.try_divide(F.sum("_ac"), F.sum("_an")).alias("af")).where(F.col("af").isNotNull())
    missing = calls.where(F.col("_missing")).select("record_id", "idx", "sample_id", *variant)
    p = F.col("af")
    best = (
        F.when(((1 - p) * (1 - p) >= 2 * p * (1 - p)) & ((1 - p) * (1 - p) >= p * p), F.lit("0/0"))
        .when(2 * p * (1 - p) >= p * p, F.lit("0/1"))
        .otherwise(F.lit("1/1"))
    )
    return missing.join(site, list(variant)).select(
        "record_id", "idx", "sample_id", *variant, "af", (2 * p).alias("dosage"), best.alias("imputed_gt")
    )


#: Positions in a block within which loci are numbered, and samples whose genotypes meet in one task.
NUMBERING_BLOCK, SAMPLE_TILE = 1_000_000, 4096
#: Blocks whose first numbers may be broadcast.
BROADCAST_MAX_BLOCKS = 500_000


def numbered_loci(loci: DataFrame, block: int = NUMBERING_BLOCK) -> DataFrame:
    """``chrom, pos, rank``: distinct loci numbered from 0 along each contig.

    Loci are numbered within blocks of positions, and a table with one row per
    block carries the count of those before it, so no task sees a whole contig.
    """
    loci = loci.select("chrom", "pos", F.floor(F.col("pos") / block).alias("block")).distinct()
    before = Window.partitionBy("chrom").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = loci.groupBy("chrom", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "chrom", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy("chrom", "block").orderBy("pos")) - 1
    numbered = loci.withColumn("within", within).join(
        broadcast_if_small(stored(blocks, "locus_blocks"), BROADCAST_MAX_BLOCKS), ["chrom", "block"]
    )
    return numbered.select("chrom", "pos", (F.col("first") + F.col("within")).cast("long").alias("rank"))


PAIR_SCHEMA = "chrom string, a long, b long, n long, x double, y double, xx double, yy double, xy double"


def _pair_sums(window: int, group: int):
    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        start = int(pdf["grp"].iloc[0]) * group
        _, sample = np.unique(pdf["sample_id"].to_numpy(dtype=object), return_inverse=True)
        place = pdf["rank"].to_numpy() - start
        g, called = np.zeros((2, group + window, sample.max() + 1), np.float32)  # exact: sums stay far below 2 ** 24
        g[place, sample], called[place, sample] = pdf["g"], 1
        both = called[:group] @ called.T
        first, second = np.nonzero(both)
        near = (second > first) & (second < first + window)
        first, second = first[near], second[near]
        products = [p[:group] @ q.T for p, q in ((g, called), (called, g), (g * g, called), (called, g * g), (g, g))]
        found = np.column_stack([first + start, second + start, *[p[first, second].astype(float) for p in (both, *products)]])
        pairs = pd.DataFrame(found, columns=["a", "b", "n", "x", "y", "xx", "yy", "xy"]).astype({"a": int, "b": int, "n": int})
        pairs.insert(0, "chrom", pdf["chrom"].iloc[0])
        return pairs

    return add_up


def linked_loci(genotypes: DataFrame, window: int, r2_max: float, group: int = 256) -> DataFrame:
    """``chrom, a, b``: ranks of loci less than ``window`` apart whose genotypes have r² above ``r2_max``.

    ``genotypes`` has ``chrom, rank, sample_id, g``.  A group of consecutive loci
    also gets the ``window - 1`` loci after it, so no pair is lost at a border.
    The sums behind r² are added up over tiles of samples.
    """
    own, reached = F.floor(F.col("rank") / group), F.floor((F.col("rank") - window + 1) / group)
    tiles = genotypes.agg(F.approx_count_distinct("sample_id")).first()[0] // SAMPLE_TILE + 1
    dealt = genotypes.select(
        "chrom", "rank", "sample_id", "g",
        F.explode(F.sequence(F.greatest(reached, F.lit(0)), own)).alias("grp"),
        F.pmod(F.xxhash64("sample_id"), F.lit(tiles)).alias("tile"),
    )
    # A fixed number of tasks: by their bytes alone, Spark would give a few tasks all of the products.
    tasks = 16 * genotypes.sparkSession.sparkContext.defaultParallelism
    sums = dealt.repartition(tasks, "chrom", "grp", "tile").groupBy("chrom", "grp", "tile").applyInPandas(_pair_sums(window, group), PAIR_SCHEMA)
    total = sums.groupBy("chrom", "a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    shared, spread = n * F.col("xy") - x * y, (n * F.col("xx") - x * x) * (n * F.col("yy") - y * y)
    return total.where((spread > 0) & (shared * shared > r2_max * spread)).select("chrom", "a", "b")


def unlinked_subset(loci: DataFrame, links: DataFrame) -> DataFrame:
    """``chrom, rank`` of loci of which no two are linked, and to which none can be added.

    Loci are ranked by a hash.  In each round those that come before all
    their undecided neighbours are kept and their neighbours dropped.  In a
    random order the number of rounds grows with the logarithm of the table.
    """
    both = links.select("chrom", F.col("a").alias("rank"), F.col("b").alias("other")).union(links.select("chrom", "b", "a"))
    order = lambda c: F.struct(F.xxhash64("chrom", c), F.col(c))
    open_links = stored(both, "locus_links")
    kept = loci.join(open_links.select("chrom", "rank").distinct(), ["chrom", "rank"], "left_anti").select("chrom", "rank")
    while not open_links.isEmpty():
        first = open_links.groupBy("chrom", "rank").agg(F.min(order("other")).alias("next")).where(order("rank") < F.col("next"))
        first = stored(first.select("chrom", "rank"), "kept_loci")
        dropped = open_links.join(first, ["chrom", "rank"], "left_semi").select("chrom", F.col("other").alias("rank")).distinct()
        dropped = stored(dropped, "dropped_loci")
        rest = open_links.join(first.union(dropped), ["chrom", "rank"], "left_anti")
        still = rest.join(dropped.withColumnRenamed("rank", "other"), ["chrom", "other"], "left_anti").select("chrom", "rank", "other")
        freed = rest.select("chrom", "rank").distinct().join(still.select("chrom", "rank").distinct(), ["chrom", "rank"], "left_anti")
        kept = kept.union(first).union(stored(freed, "kept_loci"))
        open_links = stored(still, "locus_links")
    return kept


def ld_pruning(records: DataFrame, manifest: DataFrame, window: int = 50, r2_max: float = 0.2) -> DataFrame:
    """``chrom, pos`` of loci of which no two less than ``window`` loci apart have r² above ``r2_max``.

    No further locus could be added.  r² is taken over the samples called at both
    loci; where they don't vary, the loci count as unlinked.
    """
    genotypes = stored(biallelic_genotypes(records, manifest), "genotypes")
    loci = stored(numbered_loci(genotypes), "numbered_loci")
    links = linked_loci(genotypes.join(loci, ["chrom", "pos"]), window, r2_max)
    return loci.join(unlinked_subset(loci, links), ["chrom", "rank"]).select("chrom", "pos")
