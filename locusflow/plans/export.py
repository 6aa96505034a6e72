"""Writing a stored variant table as VCF text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.session import stored
from locusflow.sources.text import read_numbered_lines

HEADER_START = (
    "##fileformat=VCFv4.1",
    '##INFO=<ID=DP,Number=1,Type=Integer,Description="Read depth">',
)
COLUMN_LINE = "\t".join(("#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO"))


def vcf_text(variants: DataFrame, catalog: DataFrame) -> DataFrame:
    """The single column ``line``, sorted: header, then one line for each row of ``variants``.

    Rows follow the contigs' ``rank`` in the catalog, those of other contigs
    come last, then ``chrom, pos, ref, alt, dp``.  Repeated rows stay.
    """
    spark = variants.sparkSession
    fixed = spark.createDataFrame(
        [(k, line) for k, line in enumerate(HEADER_START)] + [(3, COLUMN_LINE)], "part int, line string"
    )
    contigs = catalog.select(
        F.lit(2).alias("part"), F.format_string("##contig=<ID=%s,length=%d>", "chrom", "length").alias("line"), "rank", "chrom"
    )
    rows = variants.join(catalog.select("chrom", "rank"), "chrom", "left").select(
        F.lit(4).alias("part"),
        F.concat_ws("\t", "chrom", "pos", F.lit("."), "ref", "alt", F.lit("."), F.lit("."), F.concat(F.lit("DP="), "dp")).alias("line"),
        "rank", "chrom", "pos", "ref", "alt", "dp",
    )
    lines = fixed.unionByName(contigs, allowMissingColumns=True).unionByName(rows, allowMissingColumns=True)
    return lines.orderBy("part", F.col("rank").asc_nulls_last(), "chrom", "pos", "ref", "alt", "dp").select("line")


def export_vcf(variants: DataFrame, catalog: DataFrame, path: str) -> str:
    """Overwrite the folder ``path`` with text files that are the VCF file when joined in name order."""
    vcf_text(variants, catalog).write.mode("overwrite").text(path)
    return path


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a file written in parts by :func:`export_vcf`."""
    lines = read_numbered_lines(spark, path)
    before = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = lines.groupBy("file_path").agg(F.max("line_no").alias("n")).select(
        "file_path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    return lines.join(stored(parts, "text_parts"), "file_path").select((F.col("first") + F.col("line_no")).alias("line_no"), "line")
