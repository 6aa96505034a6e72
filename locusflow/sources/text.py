"""Lines of text files, in their order and with their numbers.

``spark.read.text`` returns lines without saying where they stand, and one large
file may be split over many tasks.  :func:`read_lines` gives every line its
place, which one scan is enough for: the start of the line's split, and an id
that grows along the split.  Places sort as the lines do.

:func:`read_numbered_lines` turns places into line numbers.  A first scan counts
the lines of each split; the running sum over a file's splits is the number of
lines before each of them.  That table has one row for each split and is
broadcast if it is small enough, so text is never shuffled.  Both scans
must cut the files alike, also if executors come or go in between, so they read
through a session of their own in which splits do not depend on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.operators.joins import broadcast_if_small
from locusflow.session import job_dir

#: Input splits whose line offsets may be broadcast: a path and four numbers each.
BROADCAST_MAX_BLOCKS = 500_000


def read_lines(spark: SparkSession, paths, names: str | None = None) -> DataFrame:
    """``file_path, place, line`` for every physical line of the given plain or gzip files.

    ``paths`` is one path or a list; folders are searched recursively, for files
    whose name matches the pattern ``names`` if one is given.  Lines end at
    ``\\n``, so those of CRLF files keep their ``\\r``.  ``place`` sorts the lines
    of a file; it is not a line number.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if names:
        reader = reader.option("pathGlobFilter", names)
    return reader.text([paths] if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block_start"), F.monotonically_increasing_id().alias("row_id")
        ).alias("place"),
        F.col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, paths, names: str | None = None) -> DataFrame:
    """``file_path, line_no, line``: as :func:`read_lines`, with line numbers from 1.

    A line of a split that was not counted, as after a file has changed, is an error.
    """
    raw = read_lines(_with_fixed_splits(spark), paths, names).select(
        "file_path", F.col("place.block_start").alias("block_start"), F.col("place.row_id").alias("row_id"), "line"
    )
    blocks = raw.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id"))
    counted = job_dir(spark, "text_blocks")
    blocks.write.parquet(counted)
    per_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spark.read.schema(blocks.schema).parquet(counted).select(
        "file_path", "block_start", (F.coalesce(F.sum("n").over(per_file), F.lit(0)) - F.col("first_id") + 1).alias("offset")
    )
    uncounted = F.raise_error(F.concat(F.lit("line of an uncounted split of "), "file_path")).cast("long")
    # The caller's session is on the left, and so that of the result.
    return broadcast_if_small(offsets, BROADCAST_MAX_BLOCKS).join(raw, ["file_path", "block_start"], "right").select(
        "file_path", F.coalesce(F.col("offset") + F.col("row_id"), uncounted).alias("line_no"), "line"
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """A session with the settings that ``spark`` has now, in which files are always cut alike."""
    fixed = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if fixed.conf.isModifiable(key):
            fixed.conf.set(key, value)
    if not spark.conf.get("spark.sql.files.minPartitionNum", None):
        fixed.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return fixed
