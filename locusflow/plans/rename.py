"""Renaming contigs of a stored variant table by dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.operators.contigs import contig_summary, rename_contigs
from locusflow.sources import storage
from locusflow.sources.dictionary import (
    parse_dictionary_lines,
    read_dictionary_files,
    valid_entries,
    validated_dictionary,
)


def change_contig_names(
    spark: SparkSession,
    snp_path: str,
    names: DataFrame,
    out_dir: str | None = None,
) -> tuple[str, DataFrame]:
    """Rename, store and summarize: returns ``(written path, summary)``.

    The dictionary (``chrom, custom_name``) is validated before anything is
    written.  The renamed rows overwrite ``<snp_path>.CSV-Mapped.parquet``;
    the summary (``chrom, n_snps, avg_pos``) is computed from the written
    table, reading only ``chrom`` and ``pos``.
    """
    names = validated_dictionary(names)
    renamed = rename_contigs(storage.parquet_scan(spark, snp_path), names)
    path = storage.mapped_sink(renamed, snp_path, out_dir)
    return path, contig_summary(spark.read.parquet(path).select("chrom", "pos"))


def change_contig_names_from_file(
    spark: SparkSession, snp_path: str, dictionary_path: str, out_dir: str | None = None
) -> tuple[str, DataFrame]:
    """:func:`change_contig_names` with the dictionary in a text file of ``contig;new_name`` lines.

    Raises :class:`ValueError` for an invalid dictionary, before anything is written.
    """
    entries = parse_dictionary_lines(read_dictionary_files(spark, dictionary_path))
    return change_contig_names(spark, snp_path, entries.select("chrom", "custom_name"), out_dir)


def summary_per_dictionary(variants: DataFrame, dictionary_lines: DataFrame) -> DataFrame:
    """``dict_name, chrom, n_snps, avg_pos`` for every valid dictionary.

    All dictionaries are handled by one join: entries of invalid dictionaries
    are removed by an anti-join, the remaining ``(dict_name, chrom)`` entries
    join the variants on ``chrom`` and the result is grouped by dictionary and
    new name.  The variant table is aggregated per contig first (count and sum
    of positions), so the join sees one row per contig, not one per variant.
    """
    entries = valid_entries(parse_dictionary_lines(dictionary_lines)).select("dict_name", "chrom", "custom_name")
    per_contig = variants.groupBy("chrom").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("pos").cast("decimal(38,0)")).alias("s")
    )
    joined = per_contig.join(entries, "chrom")
    return joined.groupBy("dict_name", F.col("custom_name").alias("chrom")).agg(
        F.sum("n").alias("n_snps"), (F.sum("s").cast("double") / F.sum("n")).alias("avg_pos")
    )
