"""Taking files back out of a stored variant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.operators.joins import broadcast_if_small
from locusflow.operators.loci import extract_first_calls, variant_table_diff
from locusflow.sources import storage

#: File paths that may be broadcast to the records.
PATHS_BROADCAST_MAX = 100_000


def withdraw_files(spark: SparkSession, path: str, records: DataFrame, files: DataFrame, coverage: int) -> DataFrame:
    """Replace the table at ``path`` by the extraction without ``files`` (``file_path``); return the loci that change.

    A locus whose first call came from a withdrawn file gets the first call of
    the others, or goes if that one is too shallow.  Columns: ``chrom, pos``, ``change``
    (``removed``, ``added`` or ``replaced``) and the new ``dp, ref, alt``.
    Withdrawing the same files again changes nothing.
    """
    before = storage.parquet_scan(spark, path)
    withdrawn = broadcast_if_small(files.select("file_path").distinct(), PATHS_BROADCAST_MAX)
    staying = records.where(F.col("pos").isNotNull()).join(withdrawn, "file_path", "left_anti")
    after = storage.parquet_scan(spark, storage.publish(spark, extract_first_calls(staying, coverage, on_null="drop"), path))
    change = F.when(F.col("status") == "lost", "removed").when(F.col("status") == "gained", "added").otherwise("replaced")
    return variant_table_diff(before, after).select("chrom", "pos", change.alias("change"), "dp", "ref", "alt")
