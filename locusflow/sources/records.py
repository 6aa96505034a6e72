"""Call records: VCF data lines already split into their fields.

The table holds one row per delivered data line (``record_id``), the file and
line it came from, the eight fixed VCF columns, the FORMAT keys and one raw
':'-joined string per sample.  A delivery system may re-send a line; such
copies share ``record_id`` and are equal in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CALL_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("chrom", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("alt", T.StringType()),
        T.StructField("qual", T.DoubleType()),
        T.StructField("filter", T.StringType()),
        T.StructField("info", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("samples", T.ArrayType(T.StringType())),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("sample_names", T.ArrayType(T.StringType())),
        T.StructField("caller", T.StringType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

VARIANT_SCHEMA = T.StructType(
    [
        T.StructField("chrom", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("dp", T.IntegerType()),
        T.StructField("ref", T.StringType()),
        T.StructField("alt", T.StringType()),
    ]
)

KNOWN_SITE_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("chrom", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("ref", T.StringType()),
        T.StructField("alt", T.StringType()),
        T.StructField("af", T.DoubleType()),
        T.StructField("panel", T.StringType()),
    ]
)

CONTIG_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("chrom", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

#: Record order: the position of a data line among all input files.
RECORD_ORDER = ("file_path", "line_no", "record_id")


def read_call_records(spark: SparkSession, path: str) -> DataFrame:
    """Call records from Parquet, with the fixed schema (no inference)."""
    return spark.read.schema(CALL_RECORD_SCHEMA).parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The file manifest: one row per registered call file (copies possible)."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_known_sites(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KNOWN_SITE_SCHEMA).parquet(path)


def read_contig_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CONTIG_CATALOG_SCHEMA).parquet(path)


def unique_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per ``record_id``, keeping only ``columns`` (all if none given).

    Re-delivered lines are exact copies, so they stay equal in any columns and
    distinct rows are distinct records: a hash aggregate without sorting.
    Derive columns before this call, so that raw INFO and sample strings are
    not shuffled.
    """
    if columns:
        cols = list(dict.fromkeys(("record_id",) + columns))
        records = records.select(*cols)
    return records.distinct()


def unique_manifest(manifest: DataFrame) -> DataFrame:
    """One manifest row per file: repeated registrations are identical copies."""
    return manifest.dropDuplicates(["file_id"])


def file_sample_names(manifest: DataFrame) -> DataFrame:
    """``file_path -> sample_names`` with repeated registrations collapsed."""
    return manifest.select("file_path", "sample_names").dropDuplicates(["file_path"])
