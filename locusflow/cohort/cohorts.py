"""Work across cohorts that were sequenced apart: how far they differ, and one table of all their samples.

Records and names are as in :mod:`locusflow.cohort.multisample`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusflow.cohort.multisample import VARIANT
from locusflow.functions.vcf import genotype_parts


def _values(key: str, wrap) -> Column:
    """``wrap`` applied to every sample's value of a FORMAT key; null where there is none."""
    place = (F.array_position(F.split("format", ":"), F.lit(key)) - 1).cast("int")
    return F.transform("samples", lambda s: wrap(F.get(F.split(s, ":"), place)))


def differentiation(records: DataFrame, block: int = 5_000_000) -> DataFrame:
    """Hudson's Fst of each two cohorts, with a standard error from a jackknife over genome blocks.

    Columns: ``cohort_a, cohort_b`` (a before b), ``n_variants``, ``n_blocks``,
    ``fst``, ``std_error``.  Variants with one alternate allele count where both
    cohorts have at least two called alleles, ``0`` or ``1``.  ``fst`` is null if no allele
    differs anywhere, ``std_error`` if there is one block or if all differences lie in one.
    Records are reduced to allele counts before they are shuffled.
    """
    codes = F.flatten(F.filter(_values("GT", genotype_parts), lambda parts: parts.isNotNull()))
    alleles = records.where(~F.col("alt").contains(",")).select(
        "cohort", *VARIANT, "record_id", F.filter(codes, lambda c: c.isin("0", "1")).alias("codes")
    )
    counts = alleles.select("cohort", *VARIANT, F.struct(
        "record_id", F.size("codes").alias("n"), F.size(F.array_remove("codes", "0")).alias("n_alt")
    ).alias("counts"))
    first = counts.groupBy("cohort", *VARIANT).agg(F.min("counts").alias("c")).where("c.n >= 2")
    member = F.struct("cohort", F.col("c.n").alias("n"), (F.col("c.n_alt") / F.col("c.n")).alias("p"))
    variants = first.groupBy(*VARIANT).agg(F.sort_array(F.collect_list(member)).alias("members"))  # one a cohort
    a_with_later = F.transform("members", lambda a, i: F.transform(
        F.slice("members", i + 2, F.size("members")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = variants.select("chrom", F.floor((F.col("pos") - 1) / block).alias("block"), F.inline(F.flatten(a_with_later)))

    p, q, n, m = (F.col(c) for c in ("a.p", "b.p", "a.n", "b.n"))
    between = (p - q) * (p - q) - p * (1 - p) / (n - 1) - q * (1 - q) / (m - 1)
    total = p * (1 - q) + q * (1 - p)
    pair = ["cohort_a", "cohort_b"]
    blocks = (
        pairs.groupBy(F.col("a.cohort").alias("cohort_a"), F.col("b.cohort").alias("cohort_b"), "chrom", "block")
        .agg(F.count(F.lit(1)).alias("size"), F.sum(between).alias("between"), F.sum(total).alias("total"), F.count_if(total > 0).alias("varied"))
    )
    whole = Window.partitionBy(*pair)  # one row a block
    others = {c: F.sum(c).over(whole) - F.col(c) for c in ("between", "total", "varied")}
    left_out = blocks.withColumn("without", F.when(others["varied"] > 0, others["between"] / others["total"]))
    n_blocks = F.count(F.lit(1))
    return left_out.groupBy(*pair).agg(
        F.sum("size").alias("n_variants"),
        n_blocks.alias("n_blocks"),
        F.when(F.sum("varied") > 0, F.sum("between") / F.sum("total")).alias("fst"),
        F.when((n_blocks > 1) & (F.count("without") == n_blocks), F.sqrt((n_blocks - 1) * F.var_pop("without"))).alias("std_error"),
    )


def merged_samples(names: DataFrame) -> DataFrame:
    """``place, cohort, sample_id`` of every sample of a merged table: by cohort, then as the cohort lists them."""
    before = F.coalesce(F.sum(F.size("sample_names")).over(Window.orderBy("cohort").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = names.select("cohort", "sample_names", before.alias("before"))  # one row a cohort
    return listed.select("before", "cohort", F.posexplode("sample_names").alias("idx", "sample_id")).select(
        (F.col("before") + F.col("idx")).alias("place"), "cohort", "sample_id"
    )


def merge_cohorts(records: DataFrame, names: DataFrame) -> DataFrame:
    """One row per variant of any cohort, with ``samples``: a text ``GT:DP`` for each of :func:`merged_samples`.

    Values keep their text.  An absent one becomes ``./.`` or ``.``; so do both
    where a sample's cohort lacks the variant, as nothing tells that it was
    looked for.  Only the number of samples in each cohort comes to the driver.
    """
    sizes = sorted((r["cohort"], r["size"]) for r in names.select("cohort", F.size("sample_names").alias("size")).collect())
    absent = F.lit("./.:.")
    genotypes, depths = _values("GT", lambda v: F.coalesce(v, F.lit("./."))), _values("DP", lambda v: F.coalesce(v, F.lit(".")))
    texts = F.zip_with(genotypes, depths, lambda gt, dp: F.concat_ws(":", gt, dp))
    first = records.select("cohort", *VARIANT, "record_id", texts.alias("texts")).groupBy("cohort", *VARIANT).agg(
        F.min_by("texts", "record_id").alias("texts")
    )
    by_cohort = first.groupBy(*VARIANT).agg(F.map_from_entries(F.collect_list(F.struct("cohort", "texts"))).alias("found"))
    layout = F.array(*[F.struct(F.lit(c).alias("cohort"), F.lit(n).alias("size")) for c, n in sizes])
    filled = F.transform(layout, lambda c: F.slice(
        F.concat(F.coalesce(F.try_element_at("found", c["cohort"]), F.array().cast("array<string>")), F.array_repeat(absent, c["size"])),
        F.lit(1), c["size"]))
    return by_cohort.select(*VARIANT, (F.flatten(filled) if sizes else F.array().cast("array<string>")).alias("samples"))
