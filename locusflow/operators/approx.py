"""Approximate aggregates with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusflow.functions.vcf import first_sample_depth
from locusflow.sources.records import unique_records


def approx_distinct_loci_by_contig(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct positions per contig (relative std. error ``rsd``)."""
    return (
        records.where(F.col("pos").isNotNull())
        .groupBy("chrom")
        .agg(F.approx_count_distinct("pos", rsd).cast("double").alias("approx_loci"))
    )


def approx_depth_quantiles_by_contig(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of first-sample depth per contig.

    ``percentile_approx`` keeps a quantile summary per group whose size
    depends on ``accuracy`` (rank error about ``n / accuracy``), not on ``n``.
    """
    depths = unique_records(records.select("record_id", "chrom", first_sample_depth().alias("dp"))).where(
        F.col("dp").isNotNull()
    )
    q = F.percentile_approx("dp", [0.5, 0.9, 0.99], accuracy)
    return depths.groupBy("chrom").agg(q.alias("q")).select(
        "chrom",
        F.get("q", 0).cast("int").alias("p50"),
        F.get("q", 1).cast("int").alias("p90"),
        F.get("q", 2).cast("int").alias("p99"),
    )
