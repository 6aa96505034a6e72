"""Operators on the file manifest and per-file ingestion statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.sources.records import file_sample_names, unique_manifest


def file_ingest_summary(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file in the records: distinct records, distinct loci, last line, samples registered."""
    per_file = records.groupBy("file_path").agg(
        F.count_distinct("record_id").alias("n_records"),
        F.count_distinct(F.when(F.col("pos").isNotNull(), F.struct("chrom", "pos"))).alias("n_loci"),
        F.max("line_no").alias("max_line"),
    )
    samples = file_sample_names(manifest).select("file_path", F.size("sample_names").alias("n_samples"))
    return per_file.join(samples, "file_path", "left")


def repeated_registrations(manifest: DataFrame) -> DataFrame:
    """``kind, name, n``: files registered more than once, samples in several files."""
    files = (
        manifest.groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("file").alias("kind"), F.col("file_path").alias("name"), "n")
    )
    samples = (
        manifest.select("file_path", F.explode("sample_names").alias("name"))
        .groupBy("name")
        .agg(F.count_distinct("file_path").alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("sample").alias("kind"), "name", "n")
    )
    return files.unionByName(samples)


def late_file_report(manifest: DataFrame, max_lag_hours: float = 48.0) -> DataFrame:
    """Files received more than ``max_lag_hours`` after calling (late) or before it."""
    lag = (F.unix_micros("received_at") - F.unix_micros("called_at")) / F.lit(3_600_000_000.0)
    files = unique_manifest(manifest).select("file_id", "file_path", lag.alias("lag_hours"))
    status = F.when(F.col("lag_hours") > max_lag_hours, F.lit("late")).when(F.col("lag_hours") < 0, F.lit("before_call"))
    return files.withColumn("status", status).where(F.col("status").isNotNull())
