"""Per-record operators: annotations, classes, filters and quality checks.

Call records can be delivered twice (same ``record_id``, equal in every
column).  Operators that count records count each ``record_id`` once; they
project the needed columns before deduplicating so the shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.functions.vcf import (
    first_sample_depth,
    info_double,
    info_flag,
    info_int,
    site_depth,
    variant_class,
)
from locusflow.sources.records import unique_records

#: INFO keys typed by :func:`vcf_info_fields`: (output column, key, type).
INFO_FIELDS = (
    ("dp", "DP", "int"),
    ("fs", "FS", "double"),
    ("mq", "MQ", "double"),
    ("mq_rank_sum", "MQRankSum", "double"),
    ("qd", "QD", "double"),
    ("read_pos_rank_sum", "ReadPosRankSum", "double"),
    ("fraction_informative_reads", "FractionInformativeReads", "double"),
)


def info_columns(info="info"):
    cols = []
    for name, key, kind in INFO_FIELDS:
        cols.append((info_int(info, key) if kind == "int" else info_double(info, key)).alias(name))
    return cols


def vcf_info_fields(records: DataFrame) -> DataFrame:
    """Typed INFO annotations per record; missing keys and bad numbers are null."""
    return unique_records(records.select("record_id", *info_columns(), info_flag("info", "DB").alias("db")))


def variant_class_counts(records: DataFrame) -> DataFrame:
    """Records per contig and class (snp, mnp, insertion, deletion, multiallelic)."""
    recs = unique_records(records, "chrom", "ref", "alt")
    return recs.groupBy("chrom", variant_class().alias("class")).agg(F.count(F.lit(1)).alias("n_records"))


def split_multiallelic(records: DataFrame) -> DataFrame:
    """One row per alternate allele; ``allele_idx`` is 1-based, empty parts kept."""
    recs = unique_records(records, "chrom", "pos", "ref", "alt")
    return recs.select(
        "record_id", "chrom", "pos", "ref", F.posexplode(F.split("alt", ",", -1)).alias("i", "part")
    ).select(
        "record_id", (F.col("i") + 1).cast("int").alias("allele_idx"), "chrom", "pos", "ref", F.col("part").alias("alt")
    )


def filter_status_counts(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records per whole FILTER value (null kept) and contig kind ('unknown' if not catalogued).

    Records are counted per ``(chrom, filter)`` first, so the catalog join
    sees one row per contig and filter value.
    """
    per_contig = unique_records(records, "chrom", "filter").groupBy("chrom", "filter").agg(
        F.count(F.lit(1)).alias("n")
    )
    kinds = catalog.select("chrom", "kind")
    return (
        per_contig.join(kinds, "chrom", "left")
        .groupBy("filter", F.coalesce("kind", F.lit("unknown")).alias("kind"))
        .agg(F.sum("n").alias("n_records"))
    )


def pass_quality_snps(records: DataFrame, min_qual: float = 30.0) -> DataFrame:
    """Single-base records that passed filters (null or PASS) with quality >= ``min_qual``."""
    keep = (
        (F.col("filter").isNull() | (F.col("filter") == "PASS"))
        & F.col("qual").isNotNull()
        & (F.col("qual") >= min_qual)
        & (F.char_length("ref") == 1)
        & (F.char_length("alt") == 1)
    )
    return unique_records(records.where(keep), "chrom", "pos", "ref", "alt", "qual")


def depth_histogram_by_contig(records: DataFrame, width: int = 10) -> DataFrame:
    """Records per contig and first-sample depth bin ``floor(dp/width)*width`` (null bin kept)."""
    recs = unique_records(records.select("record_id", "chrom", first_sample_depth().alias("dp")))
    bin_ = (F.floor(F.col("dp") / width) * width).cast("int")
    return recs.groupBy("chrom", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("n_records"))


def depth_source_discordance(records: DataFrame, threshold: int = 40) -> DataFrame:
    """Records whose INFO DP and first-sample DP are both set and differ.

    ``crosses_<threshold>`` is true when exactly one of them reaches it, i.e.
    when the choice of depth source decides the extraction.
    """
    both = records.select(
        "record_id", site_depth().alias("info_dp"), first_sample_depth().alias("format_dp")
    ).where(F.col("info_dp").isNotNull() & F.col("format_dp").isNotNull() & (F.col("info_dp") != F.col("format_dp")))
    crosses = (F.col("info_dp") >= threshold) != (F.col("format_dp") >= threshold)
    return unique_records(both).withColumn(f"crosses_{threshold}", crosses)


def indel_length_distribution(records: DataFrame) -> DataFrame:
    """Records per ``len(alt) - len(ref)`` for biallelic records of unequal lengths."""
    recs = unique_records(records.where(~F.col("alt").contains(",")), "ref", "alt")
    length = (F.char_length("alt") - F.char_length("ref")).cast("int")
    return (
        recs.where(F.char_length("ref") != F.char_length("alt"))
        .groupBy(length.alias("length"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


_BASES = r"^[ACGTN]+\z"


def contig_problems(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``records`` with ``problem``: the first failed check, or null if clean.

    Checks in order: ``no_position``, ``unknown_contig`` (exact name),
    ``out_of_range`` (outside 1..length), ``bad_allele`` (ref or an alt part
    empty or not upper-case A/C/G/T/N; an alt part may be '*').
    """
    cat = catalog.select("chrom", F.col("length").alias("_length"), F.lit(True).alias("_known"))
    alt_ok = F.forall(F.split("alt", ",", -1), lambda p: p.rlike(_BASES) | (p == F.lit("*")))
    problem = (
        F.when(F.col("pos").isNull(), F.lit("no_position"))
        .when(F.col("_known").isNull(), F.lit("unknown_contig"))
        .when((F.col("pos") < 1) | (F.col("pos") > F.col("_length")), F.lit("out_of_range"))
        .when(~F.col("ref").rlike(_BASES) | ~alt_ok, F.lit("bad_allele"))
    )
    return records.join(cat, "chrom", "left").select(*records.columns, problem.alias("problem"))


def split_clean_and_quarantined(records: DataFrame, catalog: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write whole clean records and quarantined ones (with their problem) to separate tables.

    Clean records go from the scan to their table without a shuffle, copies
    included, as they came.  Quarantined ones are few and are written once each.
    """
    checked = contig_problems(records, catalog)
    checked.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite").parquet(clean_path)
    unique_records(checked.where(F.col("problem").isNotNull())).write.mode("overwrite").parquet(quarantine_path)


def region_query(records: DataFrame, chrom: str, start: int, end: int) -> DataFrame:
    """Distinct records on ``chrom`` whose span ``[pos, pos+len(ref)-1]`` meets ``[start, end]``.

    ``pos <= end`` is pushed to the Parquet scan; the span end is then tested
    on the surviving rows.
    """
    hit = (
        (F.col("chrom") == F.lit(chrom))
        & (F.col("pos") <= F.lit(end))
        & (F.col("pos") + F.char_length("ref") - 1 >= F.lit(start))
    )
    return unique_records(records.where(hit), "file_path", "line_no", "pos", "ref", "alt")
