"""Extraction: from call records (or VCF text) to a stored variant table.

The rule, applied in this order: keep the first call of each locus in record
order, *then* keep it when its depth reaches the coverage (inclusive).  A locus
whose first call is too shallow yields nothing even if a later call is deeper.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.operators.loci import depth_column, extract_first_calls, filter_min_depth, first_per_group, project_variants
from locusflow.session import job_dir
from locusflow.sources import storage
from locusflow.sources.records import read_call_records
from locusflow.sources.storage import VARIANT_COLUMNS
from locusflow.sources.text import read_lines
from locusflow.sources.vcf_text import parse_vcf_lines, records_from_text


def extract_snps(
    spark: SparkSession,
    path: str,
    coverage: int,
    depth_source: str = "format",
    on_null: str = "error",
    out_dir: str | None = None,
) -> str:
    """Extract call records at ``path`` and overwrite ``<path>.LargerThenCoverage-<n>.parquet``.

    ``out_dir`` places the output in another folder (for read-only inputs).
    Returns the written path.
    """
    rows = extract_first_calls(read_call_records(spark, path), coverage, depth_source, on_null)
    return storage.extract_sink(rows, path, coverage, out_dir)


def extract_snps_from_text(
    spark: SparkSession,
    lines: DataFrame,
    source_path: str,
    coverage: int,
    on_null: str = "error",
    out_dir: str | None = None,
    quarantine_path: str | None = None,
) -> str:
    """Extract from numbered VCF lines (``file_path, line_no, line``).

    Malformed data lines (fewer than 10 fields, or a position that is not all
    digits) are left out; when ``quarantine_path`` is given they are written
    there with file, line number and reason.  Returns the written table path.
    """
    parsed = parse_vcf_lines(lines)
    if quarantine_path:
        problem = F.coalesce(F.col("problem"), F.lit("too_few_fields"))
        parsed.where(~F.col("_ok10")).select("file_path", "line_no", "line", problem.alias("problem")).write.mode(
            "overwrite"
        ).parquet(quarantine_path)
    rows = extract_first_calls(records_from_text(parsed), coverage, "format", on_null)
    return storage.extract_sink(rows, source_path, coverage, out_dir)


def run_key(*parts) -> str:
    """A stable name for one job's inputs and parameters."""
    return hashlib.sha1("\x1f".join(map(str, parts)).encode()).hexdigest()[:16]


def extract_snps_restartable(
    spark: SparkSession,
    path: str,
    coverage: int,
    work_dir: str,
    out_dir: str | None = None,
    depth_source: str = "format",
    on_null: str = "error",
) -> str:
    """Extraction that can be killed at any point and run again to the same table.

    The extracted rows are staged below ``work_dir`` under a name made from the
    parameters and from the names, sizes and times of the input files.  Spark
    marks the stage complete only after every task has committed.  A rerun over
    unchanged input goes on from a complete stage, and overwrites what an
    interrupted one left; changed input starts a stage of its own.  The
    output table is then replaced as a whole, see :func:`storage.publish`.  Returns
    the folder of its new version.
    """
    staged = f"{work_dir.rstrip('/')}/{run_key(path, storage.fingerprint(spark, path), coverage, depth_source, on_null)}"
    if not storage.is_complete(spark, staged):
        rows = extract_first_calls(read_call_records(spark, path), coverage, depth_source, on_null)
        storage.write_variants(rows, staged)
    return storage.publish(spark, storage.parquet_scan(spark, staged), storage.extracted_path(path, coverage, out_dir))


def merge_new_calls(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Every stored row unchanged, plus new rows whose locus the table does not hold.

    A locus already stored is never replaced.  Running the merge again with the
    same new rows adds nothing, because those loci are then stored.
    """
    fresh = new_rows.join(stored.select("chrom", "pos"), ["chrom", "pos"], "left_anti")
    return project_variants(stored).unionByName(project_variants(fresh))


def merge_new_calls_into_stored(
    spark: SparkSession,
    stored_path: str,
    records: DataFrame,
    coverage: int,
    out_path: str | None = None,
) -> str:
    """Upsert extracted ``records`` into the table at ``stored_path`` and return the folder of the new version.

    The merged table replaces the one at ``out_path`` (default: ``stored_path``)
    as a whole, see :func:`storage.publish`.  A failure leaves the old table.
    """
    stored = storage.parquet_scan(spark, stored_path)
    new_rows = extract_first_calls(records, coverage, "format", "drop")
    return storage.publish(spark, merge_new_calls(stored, new_rows), out_path or stored_path)


def _listed(spark: SparkSession, path: str, names: str | None) -> dict[str, str]:
    """Files at ``path`` without stored variant tables: ``{encoded path that scans report: plain path}``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if names:
        reader = reader.option("pathGlobFilter", names)
    files = reader.load(path).where(~F.col("path").rlike(storage.INSIDE_OUTPUT))
    found = {row[0]: row[1] for row in files.select("_metadata.file_path", "path").collect()}  # one row for each file
    if not found:
        raise FileNotFoundError(f"no input file at {path}" + (f" with a name like {names}" if names else ""))
    return found


def extract_vcf_files(
    spark: SparkSession, path: str, coverage: int, depth_source: str = "format", on_null: str = "error", names: str | None = None
) -> list[str]:
    """Extract each plain or gzip VCF file at ``path`` (a file or folder) on its own.

    Puts a table ``<file>.LargerThenCoverage-<n>.parquet`` beside every file and
    returns the tables' paths.  Any file name will do, and ``names`` narrows a folder
    down to a pattern; tables that an earlier run put there are no input.  A path
    without files is an error.  An earlier table of the same name is moved aside, see
    :func:`storage.place_all`.  Lines with fewer than 10 fields or a position that
    is not all digits are left out.

    One job handles all files in one scan, as the first call of a locus needs only
    the order of lines.  The rows are staged by file, and each file's folder is
    then moved to its name.
    """
    files = _listed(spark, path, names)
    lines = read_lines(spark, [re.sub(r"([\\\[\]{}*?])", r"\\\1", file) for file in files.values()])
    records = records_from_text(parse_vcf_lines(lines.withColumnRenamed("place", "line_no")))
    slim = records.select("file_path", "line_no", "chrom", "pos", depth_column(depth_source).alias("dp"), "ref", "alt")
    kept = filter_min_depth(first_per_group(slim, ("file_path", "chrom", "pos"), [F.col("line_no").asc()]), coverage, on_null)
    staged = job_dir(spark, "extracted_files")
    by_file = kept.select(*VARIANT_COLUMNS, F.sha1("file_path").alias("file")).hint("rebalance", "file")
    by_file.write.partitionBy("file").parquet(staged)
    return storage.place_all(
        spark,
        {
            storage.extracted_path(plain, coverage): f"{staged}/file={hashlib.sha1(encoded.encode()).hexdigest()}"
            for encoded, plain in files.items()
        },
    )
