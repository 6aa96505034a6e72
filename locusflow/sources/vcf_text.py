"""Parsing VCF text into typed rows, header tables and a quarantine of bad lines.

Input is a DataFrame of numbered lines, ``file_path, line_no, line`` - either a
stored table of lines or :func:`locusflow.sources.text.read_numbered_lines`
over plain or gzip files.  One trailing carriage return is dropped from each
line.  Data lines are the non-empty lines not starting with ``#``; their fields
are tab-separated: CHROM POS ID REF ALT QUAL FILTER INFO FORMAT and one field
per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.functions.vcf import strip_one_cr
from locusflow.operators.joins import broadcast_if_small
from locusflow.session import stored
from locusflow.sources.text import read_numbered_lines

#: Sample fields start at the tenth column.
FIXED_FIELDS = 9
#: Files whose sample counts may be broadcast: a path and a number each.
BROADCAST_MAX_FILES = 500_000
_DIGITS = r"^[0-9]+\z"


def _missing_as_null(c):
    """VCF writes '.' for a missing value; absent trailing fields are null already."""
    return F.nullif(c, F.lit("."))


def parse_vcf_lines(lines: DataFrame) -> DataFrame:
    """Split every data line and classify it.

    Output columns: ``file_path, line_no, line`` (original text), ``fields``
    (array), ``n_fields``, ``problem`` (``too_few_fields`` below 8 fields,
    ``bad_pos`` when POS is not all digits, else null) and ``_ok10`` (true for
    lines an extraction accepts: 10 or more fields and a numeric POS).
    Header and blank lines are dropped.
    """
    text = strip_one_cr("line")
    data = lines.select("file_path", "line_no", "line", text.alias("_text")).where(
        (F.length("_text") > 0) & ~F.col("_text").startswith("#")
    )
    fields = F.split(F.col("_text"), "\t", -1)
    parsed = data.select("file_path", "line_no", "line", fields.alias("fields")).withColumn(
        "n_fields", F.size("fields")
    )
    pos_ok = F.get("fields", 1).rlike(_DIGITS)
    problem = F.when(F.col("n_fields") < 8, F.lit("too_few_fields")).when(~pos_ok, F.lit("bad_pos"))
    return parsed.withColumn("problem", problem).withColumn(
        "_ok10", (F.col("n_fields") >= 10) & F.coalesce(pos_ok, F.lit(False))
    )


def typed_records(parsed: DataFrame, *more) -> DataFrame:
    """Call-record columns, and ``more``, from lines split by :func:`parse_vcf_lines`."""
    f = F.col("fields")
    return parsed.select(
        "file_path",
        "line_no",
        F.get(f, 0).alias("chrom"),
        F.get(f, 1).try_cast("bigint").alias("pos"),
        _missing_as_null(F.get(f, 2)).alias("id"),
        F.get(f, 3).alias("ref"),
        F.get(f, 4).alias("alt"),
        _missing_as_null(F.get(f, 5)).try_cast("double").alias("qual"),
        _missing_as_null(F.get(f, 6)).alias("filter"),
        _missing_as_null(F.get(f, 7)).alias("info"),
        _missing_as_null(F.get(f, 8)).alias("format"),
        F.when(F.col("n_fields") > FIXED_FIELDS, F.slice(f, FIXED_FIELDS + 1, F.col("n_fields") - FIXED_FIELDS))
        .otherwise(F.array().cast("array<string>"))
        .alias("samples"),
        *more,
    )


def vcf_scan(lines: DataFrame) -> DataFrame:
    """One typed row per well-formed data line (8+ fields, numeric POS)."""
    return typed_records(parse_vcf_lines(lines).where(F.col("problem").isNull()))


def scan_to_tables(lines: DataFrame, records_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write well-formed lines as typed records and the others, with their problem, apart.

    Each output is written by its own filtered scan, so text is never stored in between.
    """
    vcf_scan(lines).write.mode("overwrite").parquet(records_path)
    bad = parse_vcf_lines(lines).where(F.col("problem").isNotNull())
    bad.select("file_path", "line_no", "line", "problem").write.mode("overwrite").parquet(quarantine_path)
    return records_path, quarantine_path


def records_from_text(parsed: DataFrame) -> DataFrame:
    """Call-record rows (``record_id`` null) from lines an extraction accepts."""
    return typed_records(parsed.where(F.col("_ok10"))).withColumn("record_id", F.lit(None).cast("bigint"))


def header_sample_counts(lines: DataFrame) -> DataFrame:
    """``file_path, n_names``: sample names on each file's ``#CHROM`` line."""
    text = strip_one_cr("line")
    chrom_lines = lines.select("file_path", text.alias("_text")).where(F.col("_text").startswith("#CHROM"))
    n = F.greatest(F.size(F.split("_text", "\t", -1)) - FIXED_FIELDS, F.lit(0))
    return chrom_lines.groupBy("file_path").agg(F.max(n).alias("n_names"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be read as records, with the first problem found.

    ``too_few_fields`` (< 8), ``bad_pos`` (POS not all digits) or
    ``sample_count`` (sample fields differ from the names on the file's
    ``#CHROM`` line; a file without one has no names).  The name counts, one row
    per file, are stored once and broadcast if few enough, so that no text is shuffled.
    """
    parsed = parse_vcf_lines(lines)
    counts = broadcast_if_small(stored(header_sample_counts(lines), "header_sample_counts"), BROADCAST_MAX_FILES)
    n_samples = F.greatest(F.col("n_fields") - FIXED_FIELDS, F.lit(0))
    problem = F.coalesce(
        F.col("problem"),
        F.when(n_samples != F.coalesce(F.col("n_names"), F.lit(0)), F.lit("sample_count")),
    )
    return (
        parsed.join(counts, "file_path", "left")
        .select("file_path", "line_no", "line", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


_DECLARATIONS = {"##INFO=<": "INFO", "##FORMAT=<": "FORMAT", "##FILTER=<": "FILTER", "##contig=<": "contig"}


def _attr(text, key: str):
    pattern = r"[<,]" + key + r"=([^,>]*)"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def vcf_header(lines: DataFrame) -> DataFrame:
    """Declarations and sample names per file.

    ``file_path, line_no, idx, kind, id, number, type, length``: one row per
    INFO/FORMAT/FILTER/contig declaration (idx 0) and one row of kind
    ``sample`` per name on the ``#CHROM`` line (idx = 0-based position).
    """
    text = strip_one_cr("line")
    heads = lines.select("file_path", "line_no", text.alias("t")).where(F.col("t").startswith("#"))
    t = F.col("t")
    kind = None
    for prefix, name in _DECLARATIONS.items():
        kind = (F.when(t.startswith(prefix), F.lit(name)) if kind is None else kind.when(t.startswith(prefix), F.lit(name)))
    decls = heads.where(kind.isNotNull()).select(
        "file_path",
        "line_no",
        F.lit(0).alias("idx"),
        kind.alias("kind"),
        _attr(t, "ID").alias("id"),
        _attr(t, "Number").alias("number"),
        _attr(t, "Type").alias("type"),
        _attr(t, "length").try_cast("bigint").alias("length"),
    )
    fields = F.split(t, "\t", -1)
    names = heads.where(t.startswith("#CHROM")).select(
        "file_path",
        "line_no",
        F.posexplode(F.slice(fields, FIXED_FIELDS + 1, F.greatest(F.size(fields) - FIXED_FIELDS, F.lit(0)))).alias("idx", "id"),
    ).select(
        "file_path",
        "line_no",
        F.col("idx").cast("int"),
        F.lit("sample").alias("kind"),
        "id",
        F.lit(None).cast("string").alias("number"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("bigint").alias("length"),
    )
    return decls.unionByName(names)


def read_vcf(spark, paths) -> DataFrame:
    """Typed records of VCF files (plain or gzip, any splits): :func:`vcf_scan` over their lines."""
    return vcf_scan(read_numbered_lines(spark, paths))


def read_vcf_header(spark, paths) -> DataFrame:
    """Header declarations and sample names of VCF files: :func:`vcf_header` over their lines."""
    return vcf_header(read_numbered_lines(spark, paths))
