"""Comparisons with a panel of known sites.

Known sites match call records on exact ``chrom`` and ``pos`` and on alleles
compared case-insensitively (panels may soft-mask bases in lower case).  The
panel is first reduced to one row per matching key, so joins never multiply
call rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.operators.samples import carries, sample_calls
from locusflow.sources.records import unique_records

VARIANT_KEY = ("chrom", "pos", "uref", "ualt")


def _upper_alleles(df: DataFrame) -> DataFrame:
    return df.withColumn("uref", F.upper("ref")).withColumn("ualt", F.upper("alt"))


def panel_keys(known: DataFrame) -> DataFrame:
    """``chrom, pos, uref, ualt, n_panels, max_af``: one row per panel variant."""
    return (
        _upper_alleles(known)
        .groupBy(*VARIANT_KEY)
        .agg(F.count_distinct("panel").cast("int").alias("n_panels"), F.max("af").alias("max_af"))
    )


def known_site_annotation(records: DataFrame, known: DataFrame) -> DataFrame:
    """``record_id, known, n_panels, max_af`` for every distinct record with a position."""
    recs = _upper_alleles(unique_records(records.where(F.col("pos").isNotNull()), "chrom", "pos", "ref", "alt"))
    joined = recs.join(panel_keys(known), list(VARIANT_KEY), "left")
    return joined.select(
        "record_id",
        F.col("n_panels").isNotNull().alias("known"),
        F.coalesce("n_panels", F.lit(0)).cast("int").alias("n_panels"),
        "max_af",
    )


def novel_loci(variants: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose ``(chrom, pos)`` no panel entry has, whatever the alleles."""
    return variants.join(known.select("chrom", "pos"), ["chrom", "pos"], "left_anti")


def known_site_concordance_by_sample(records: DataFrame, manifest: DataFrame, known: DataFrame) -> DataFrame:
    """Per sample: carried single-base records, how many the panel contains, and the share."""
    snv = records.where((F.char_length("ref") == 1) & (F.char_length("alt") == 1))
    calls = sample_calls(snv, ("GT",), ("chrom", "pos", "ref", "alt"), manifest).where(carries("gt"))
    keys = panel_keys(known).select(*VARIANT_KEY, F.lit(True).alias("_known"))
    flagged = _upper_alleles(calls.select("sample_id", "chrom", "pos", "ref", "alt")).join(keys, list(VARIANT_KEY), "left")
    return (
        flagged.groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("n_carried"), F.count("_known").alias("n_known"))
        .withColumn("known_fraction", F.col("n_known") / F.col("n_carried"))
    )
