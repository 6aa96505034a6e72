"""Operators on loci: first call per locus, depth filters, duplicate reports.

A locus is ``(chrom, pos)`` compared as exact text: case, spaces and
invisible characters in ``chrom`` all count.  "First" means first in record
order, ``(file_path, line_no)``, with ``record_id`` breaking ties between
re-delivered copies (which are equal anyway).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusflow.functions.vcf import first_sample_depth, site_depth
from locusflow.sources.records import RECORD_ORDER
from locusflow.sources.storage import VARIANT_COLUMNS

LOCUS = ("chrom", "pos")


def first_per_group(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first row of each ``keys`` group in ``order``.

    Written as ``row_number() == 1`` so that Spark plans a ``WindowGroupLimit``
    on both sides of the shuffle: each map task forwards at most one row per
    group, which bounds the shuffle even when one locus repeats across
    thousands of files.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_first_locus(records: DataFrame, order=RECORD_ORDER) -> DataFrame:
    """First record of each locus; records without a position are left out."""
    return first_per_group(records.where(F.col("pos").isNotNull()), LOCUS, [F.col(c).asc() for c in order])


def depth_column(depth_source: str = "format") -> Column:
    """The depth an extraction judges: first sample's FORMAT DP or the site's INFO DP."""
    if depth_source == "format":
        return first_sample_depth("format", "samples")
    if depth_source == "info":
        return site_depth("info")
    raise ValueError(f"depth_source must be 'format' or 'info', not {depth_source!r}")


def filter_min_depth(df: DataFrame, coverage: int, on_null: str = "error", depth_col: str = "dp") -> DataFrame:
    """Keep rows with ``depth >= coverage`` (inclusive).

    ``on_null='error'`` fails the job on a null depth, ``'drop'`` drops it.
    """
    depth = F.col(depth_col)
    if on_null == "error":
        checked = F.when(
            depth.isNull(),
            F.raise_error(F.concat(F.lit("null depth at "), F.col("chrom"), F.lit(":"), F.col("pos").cast("string"))),
        ).otherwise(depth)
        df = df.withColumn(depth_col, checked.cast("int"))
    elif on_null != "drop":
        raise ValueError(f"on_null must be 'error' or 'drop', not {on_null!r}")
    return df.where(depth >= F.lit(coverage))


def project_variants(df: DataFrame) -> DataFrame:
    """The five stored-table columns, selected by name, in order."""
    return df.select(*VARIANT_COLUMNS)


def first_calls(records: DataFrame, depth_source: str = "format", order=RECORD_ORDER) -> DataFrame:
    """First call of every locus with its depth, before any depth test.

    Only the columns the extraction needs travel through the shuffle: the depth
    is computed from FORMAT/samples (or INFO) on the map side.
    """
    slim = records.select(*order, "chrom", "pos", depth_column(depth_source).alias("dp"), "ref", "alt")
    return dedup_first_locus(slim, order)


def extract_first_calls(
    records: DataFrame,
    coverage: int,
    depth_source: str = "format",
    on_null: str = "error",
    order=RECORD_ORDER,
) -> DataFrame:
    """Dedup *then* threshold: a locus whose first call is too shallow yields nothing."""
    return project_variants(filter_min_depth(first_calls(records, depth_source, order), coverage, on_null))


def coverage_sweep(records: DataFrame, thresholds=(0, 10, 20, 30, 40, 50, 60)) -> DataFrame:
    """``chrom, coverage, n_snps``: extracted loci per contig at each threshold, one pass.

    One dedup, then each first call is counted under every threshold it
    reaches; the thresholds are a literal array, so the expansion happens
    inside the map stage before the (partial) aggregate.
    """
    firsts = first_calls(records).where(F.col("dp").isNotNull()).select("chrom", "dp")
    ts = F.array(*[F.lit(int(t)) for t in thresholds])
    return (
        firsts.select("chrom", F.explode(F.filter(ts, lambda t: t <= F.col("dp"))).alias("coverage"))
        .groupBy("chrom", "coverage")
        .agg(F.count(F.lit(1)).alias("n_snps"))
    )


def stored_duplicate_loci(variants: DataFrame) -> DataFrame:
    """Loci stored more than once, with how many distinct ``(dp, ref, alt)`` they carry."""
    return (
        variants.groupBy(*LOCUS)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("dp", "ref", "alt")).alias("n_distinct"),
        )
        .where(F.col("n_rows") >= 2)
        .withColumn("conflicting", F.col("n_distinct") > 1)
    )


def duplicate_loci_report(records: DataFrame) -> DataFrame:
    """Loci with two or more distinct records: records, files and allele pairs per locus.

    Records are first reduced to one row per ``(locus, record_id)`` by a
    partial aggregate, so re-deliveries never reach the locus shuffle twice.
    """
    per_record = (
        records.where(F.col("pos").isNotNull())
        .select("chrom", "pos", "record_id", "file_path", "ref", "alt")
        .dropDuplicates(["chrom", "pos", "record_id"])
    )
    return (
        per_record.groupBy(*LOCUS)
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("file_path").alias("n_files"),
            F.count_distinct(F.struct("ref", "alt")).alias("n_alleles"),
        )
        .where(F.col("n_records") >= 2)
    )


def conflicting_allele_loci(records: DataFrame) -> DataFrame:
    """Loci with more than one distinct ``ref>alt`` pair, pairs sorted by code point."""
    pairs = (
        records.where(F.col("pos").isNotNull())
        .select("chrom", "pos", F.concat_ws(">", "ref", "alt").alias("allele"))
        .distinct()
    )
    return (
        pairs.groupBy(*LOCUS)
        .agg(F.sort_array(F.collect_list("allele")).alias("alleles"))
        .where(F.size("alleles") > 1)
    )


def top_depth_loci(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` deepest first-seen loci of each contig (depth desc, then pos asc).

    The top-k window is planned with ``WindowGroupLimit``, so each task keeps
    at most ``k`` rows per contig before the contig shuffle; a hot contig
    costs ``k`` rows per task, not its full size.
    """
    firsts = first_calls(records).where(F.col("dp").isNotNull()).select("chrom", "pos", "dp")
    w = Window.partitionBy("chrom").orderBy(F.col("dp").desc(), F.col("pos").asc())
    return (
        firsts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("chrom", F.col("rank").cast("int"), "pos", "dp")
    )


def extract_per_file(records: DataFrame, coverage: int, on_null: str = "drop") -> DataFrame:
    """First call per ``(file_path, chrom, pos)`` when deep enough: per-file extraction."""
    slim = records.where(F.col("pos").isNotNull()).select(
        "file_path", "line_no", "record_id", "chrom", "pos", first_sample_depth().alias("dp"), "ref", "alt"
    )
    firsts = first_per_group(slim, ("file_path", "chrom", "pos"), [F.col("line_no").asc(), F.col("record_id").asc()])
    return filter_min_depth(firsts, coverage, on_null).select("file_path", *VARIANT_COLUMNS)


def variant_table_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Loci at which a stored variant table differs from a fresh one: ``chrom, pos, status, dp, ref, alt``.

    ``status`` is ``gained`` (only fresh), ``lost`` (only stored), ``alleles``
    (no stored row has the fresh alleles) or ``depth`` (none of those that do
    has the fresh depth).  ``fresh`` has one row per locus, whose values are
    returned; ``stored`` may repeat loci.
    """
    alleles = (F.col("s.ref") == F.col("f.ref")) & (F.col("s.alt") == F.col("f.alt"))
    ever = lambda test: F.coalesce(F.bool_or(test), F.lit(False))
    both = fresh.alias("f").join(stored.alias("s"), F.expr("f.chrom = s.chrom AND f.pos = s.pos"), "full")
    compared = both.groupBy(F.coalesce("f.chrom", "s.chrom").alias("chrom"), F.coalesce("f.pos", "s.pos").alias("pos")).agg(
        F.when(F.count("s.chrom") == 0, "gained")
        .when(F.count("f.chrom") == 0, "lost")
        .when(~ever(alleles), "alleles")
        .when(~ever(alleles & (F.col("s.dp") == F.col("f.dp"))), "depth")
        .alias("status"),
        *[F.max(f"f.{c}").alias(c) for c in ("dp", "ref", "alt")],
    )
    return compared.where(F.col("status").isNotNull())
