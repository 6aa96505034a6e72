"""Column expressions over VCF fields, all built from Spark's own functions."""

from locusflow.functions.vcf import (
    alt_allele_count,
    first_sample_depth,
    format_value,
    genotype_class,
    genotype_parts,
    genotype_missing,
    info_double,
    info_flag,
    info_int,
    info_value,
    sample_value_depth,
    site_depth,
    span_end,
    strip_one_cr,
    to_int,
    variant_class,
)

__all__ = [
    "alt_allele_count",
    "first_sample_depth",
    "format_value",
    "genotype_class",
    "genotype_parts",
    "genotype_missing",
    "info_double",
    "info_flag",
    "info_int",
    "info_value",
    "sample_value_depth",
    "site_depth",
    "span_end",
    "strip_one_cr",
    "to_int",
    "variant_class",
]
