"""Contig rename dictionaries: text files of ``contig;new_name`` lines.

Parsing rules, line by line: one trailing carriage return is dropped, the line
is split on ';' and trailing empty fields are discarded.  Field 1 is the contig
(empty if no field remains), field 2 the new name (missing if absent); further
fields are ignored.  Nothing is trimmed, unquoted or case-folded, and a title
line is an ordinary entry.  A dictionary is invalid when a contig is on two
lines (even with the same name) or a line lacks a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.functions.vcf import strip_one_cr
from locusflow.sources.text import read_numbered_lines

#: Entries a dictionary may hold before renaming joins stop broadcasting it.
BROADCAST_MAX_ENTRIES = 1_000_000


def parse_dictionary_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``chrom`` and ``custom_name`` parsed from ``line_col``; other columns kept."""
    text = F.regexp_replace(strip_one_cr(line_col), r";+\z", "")
    fields = F.split(text, ";")
    return lines.withColumn("chrom", F.coalesce(F.get(fields, 0), F.lit(""))).withColumn(
        "custom_name", F.get(fields, 1)
    )


def dictionary_scan(dictionary_lines: DataFrame) -> DataFrame:
    """``dict_name, line_no, chrom, custom_name``: one parsed entry per line."""
    return parse_dictionary_lines(dictionary_lines).select(
        "dict_name", F.col("line_no").cast("int").alias("line_no"), "chrom", "custom_name"
    )


def read_dictionary_files(spark: SparkSession, paths) -> DataFrame:
    """Dictionary text files as ``dict_name, line_no, line`` (dict_name is the file path)."""
    return read_numbered_lines(spark, paths).select(
        F.col("file_path").alias("dict_name"), F.col("line_no").cast("int").alias("line_no"), "line"
    )


def dictionary_violations(entries: DataFrame) -> DataFrame:
    """``dict_name, chrom, problem, n_lines`` for each reason a dictionary is invalid.

    ``repeated_key``: the contig is on ``n_lines`` >= 2 lines.
    ``missing_name``: ``n_lines`` lines with that contig have no name.
    """
    per_key = entries.groupBy("dict_name", "chrom").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("custom_name").isNull()).alias("n_missing"),
    )
    problems = F.array(
        F.when(F.col("n") >= 2, F.struct(F.lit("repeated_key").alias("problem"), F.col("n").alias("n_lines"))),
        F.when(
            F.col("n_missing") >= 1,
            F.struct(F.lit("missing_name").alias("problem"), F.col("n_missing").alias("n_lines")),
        ),
    )
    return (
        per_key.select("dict_name", "chrom", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
        .select("dict_name", "chrom", F.col("p.problem").alias("problem"), F.col("p.n_lines").cast("long").alias("n_lines"))
    )


def valid_entries(entries: DataFrame) -> DataFrame:
    """Entries of the dictionaries that have no violation (a distributed anti-join)."""
    bad = dictionary_violations(entries).select("dict_name").distinct()
    return entries.join(bad, "dict_name", "left_anti")


def select_dictionary(entries: DataFrame, dict_name: str) -> DataFrame:
    """Entries of one dictionary, ``chrom, custom_name``."""
    return entries.where(F.col("dict_name") == F.lit(dict_name)).select("chrom", "custom_name")


def validated_dictionary(entries: DataFrame) -> DataFrame:
    """Check one dictionary's ``chrom, custom_name`` entries and return them.

    Raises :class:`ValueError` naming the first problems found.  One small
    aggregate, run before anything is written, finds whether there are any and how
    many entries there are; up to ``BROADCAST_MAX_ENTRIES`` are marked for broadcast.
    """
    if "dict_name" not in entries.columns:
        entries = entries.withColumn("dict_name", F.lit(""))
    per_key = entries.groupBy("dict_name", "chrom").agg(
        F.count(F.lit(1)).alias("n"), F.count("custom_name").alias("n_named")
    )
    found = per_key.agg(
        F.sum("n").alias("entries"), F.count_if((F.col("n") > 1) | (F.col("n_named") < F.col("n"))).alias("problems")
    ).first()
    if found["problems"]:
        first = dictionary_violations(entries).limit(5).collect()
        detail = ", ".join(f"{r['problem']} {r['chrom']!r} ({r['n_lines']} lines)" for r in first)
        raise ValueError(f"invalid rename dictionary: {detail}")
    names = entries.select("chrom", "custom_name")
    return F.broadcast(names) if (found["entries"] or 0) <= BROADCAST_MAX_ENTRIES else names


def load_dictionary(spark: SparkSession, dictionary_lines: DataFrame, dict_name: str) -> DataFrame:
    """Parse and validate dictionary ``dict_name`` of a ``dict_name, line_no, line`` table."""
    return validated_dictionary(select_dictionary(parse_dictionary_lines(dictionary_lines), dict_name))
