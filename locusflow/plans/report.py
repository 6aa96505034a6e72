"""The flagship report: extraction, renaming and per-name summary as one plan.

For each renamed contig: how many first-seen loci reach the coverage, and the
mean of their positions.  Nothing is written in between; Catalyst plans the
whole chain with one shuffle by locus and one by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from locusflow.operators.contigs import contig_summary, filter_mapped_contigs_any, rename_contigs
from locusflow.operators.loci import extract_first_calls
from locusflow.sources.vcf_text import parse_vcf_lines, records_from_text


def variant_report(
    records: DataFrame,
    names: DataFrame,
    coverage: int = 40,
    depth_source: str = "format",
    on_null: str = "drop",
) -> DataFrame:
    """``chrom, n_snps, avg_pos`` per new contig name.

    All rows of a locus share its contig, so rows of contigs the dictionary
    drops are removed before the dedup (a broadcast semi-join on the map
    side): they never enter the locus shuffle, and the first call of every
    mapped locus is unchanged.
    """
    extracted = extract_first_calls(filter_mapped_contigs_any(records, names), coverage, depth_source, on_null)
    return contig_summary(rename_contigs(extracted, names))


def variant_report_from_text(lines: DataFrame, names: DataFrame, coverage: int = 40, on_null: str = "drop") -> DataFrame:
    """The same report from numbered VCF text lines."""
    return variant_report(records_from_text(parse_vcf_lines(lines)), names, coverage, "format", on_null)
