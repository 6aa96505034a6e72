"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusflow.session import job_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage: what follows never repeats the work behind ``df``,
    also when executors are lost, and its rows stay the same for all readers.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: str, buckets: int) -> Column:
    """crc32 of the id's text modulo ``buckets``: a split that never changes between runs."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % buckets
