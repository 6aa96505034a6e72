"""Column expressions for the fields of a VCF record.

Every helper returns a :class:`pyspark.sql.Column` built from built-in
functions, so the expressions stay inside whole-stage code generation and
never call into Python.  Values that cannot be read (``.``, missing keys,
non-numbers, integer overflow) become null rather than failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: ColumnOrName) -> Column:
    """Drop exactly one trailing carriage return (files written with CRLF endings)."""
    line = _col(line)
    return F.when(line.endswith(F.lit("\r")), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def to_int(value: ColumnOrName) -> Column:
    """Integer value of a text field; null for '.', blanks, decimals and overflow."""
    return _col(value).try_cast("int")


def format_value(format_col: ColumnOrName, sample: ColumnOrName, key: str) -> Column:
    """The raw value of FORMAT ``key`` in one sample's ':'-joined string.

    The key's position is looked up in the record's own FORMAT field, so
    records with different FORMAT layouts mix freely.  Samples that drop
    trailing fields (``./.``) give null for the dropped keys.
    """
    idx = F.array_position(F.split(_col(format_col), ":"), F.lit(key))
    return F.when(idx > 0, F.get(F.split(_col(sample), ":"), (idx - 1).cast("int")))


def sample_value_depth(format_col: ColumnOrName, sample: ColumnOrName) -> Column:
    """A sample's read depth (FORMAT DP) as int, null when absent or unreadable."""
    return to_int(format_value(format_col, sample, "DP"))


def first_sample_depth(format_col: ColumnOrName = "format", samples: ColumnOrName = "samples") -> Column:
    """Read depth of the first sample of a record: the default depth of an extraction."""
    return sample_value_depth(format_col, F.get(_col(samples), 0))


def info_value(info: ColumnOrName, key: str) -> Column:
    """Raw text of INFO ``key`` (first ``KEY=value`` entry); null if absent or empty."""
    pattern = r"(?:^|;)" + re.escape(key) + r"=([^;]*)"
    return F.nullif(F.regexp_extract(_col(info), pattern, 1), F.lit(""))


def info_int(info: ColumnOrName, key: str) -> Column:
    return to_int(info_value(info, key))


def info_double(info: ColumnOrName, key: str) -> Column:
    return info_value(info, key).try_cast("double")


def info_flag(info: ColumnOrName, key: str) -> Column:
    """True when the bare flag ``key`` is one of the ';'-separated INFO entries."""
    return F.coalesce(F.array_contains(F.split(_col(info), ";"), F.lit(key)), F.lit(False))


def site_depth(info: ColumnOrName = "info") -> Column:
    """Site read depth, the integer of INFO ``DP``."""
    return info_int(info, "DP")


def genotype_parts(gt: ColumnOrName) -> Column:
    """Allele codes of a genotype, split on '/' (unphased) or '|' (phased)."""
    return F.split(_col(gt), r"[/|]")


def genotype_missing(gt: ColumnOrName) -> Column:
    """A genotype is missing when absent or when any allele code is '.'."""
    gt = _col(gt)
    return gt.isNull() | F.array_contains(genotype_parts(gt), F.lit("."))


def alt_allele_count(gt: ColumnOrName) -> Column:
    """Number of allele codes other than '0' (null for a missing genotype)."""
    parts = genotype_parts(gt)
    return F.when(~genotype_missing(gt), F.size(F.filter(parts, lambda p: p != F.lit("0"))))


def genotype_class(gt: ColumnOrName) -> Column:
    """'missing', 'hom_ref' (all codes '0'), 'het' (codes differ) or 'hom_alt'."""
    parts = genotype_parts(gt)
    n_distinct = F.size(F.array_distinct(parts))
    return (
        F.when(genotype_missing(gt), F.lit("missing"))
        .when(F.forall(parts, lambda p: p == F.lit("0")), F.lit("hom_ref"))
        .when(n_distinct > 1, F.lit("het"))
        .otherwise(F.lit("hom_alt"))
    )


def variant_class(ref: ColumnOrName = "ref", alt: ColumnOrName = "alt") -> Column:
    """'multiallelic', 'snp', 'mnp', 'insertion' or 'deletion' from the allele texts."""
    ref, alt = _col(ref), _col(alt)
    lr, la = F.char_length(ref), F.char_length(alt)
    return (
        F.when(alt.contains(","), F.lit("multiallelic"))
        .when((lr == 1) & (la == 1), F.lit("snp"))
        .when(lr == la, F.lit("mnp"))
        .when(la > lr, F.lit("insertion"))
        .otherwise(F.lit("deletion"))
    )


def span_end(pos: ColumnOrName = "pos", ref: ColumnOrName = "ref") -> Column:
    """Last reference base covered by a record: pos + length(ref) - 1."""
    return _col(pos) + F.char_length(_col(ref)) - 1
