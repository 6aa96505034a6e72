"""Stored variant tables in Parquet.

A stored variant table has the columns ``chrom, pos, dp, ref, alt`` in that
order.  Output names follow the convention of the original service: the
extraction appends ``.LargerThenCoverage-<n>.parquet`` to its input path and
the renaming appends ``.CSV-Mapped.parquet``.  Writes overwrite.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.sources.records import VARIANT_SCHEMA

VARIANT_COLUMNS = ("chrom", "pos", "dp", "ref", "alt")
#: Matches the path of a file inside a table that an extraction or a renaming wrote.
INSIDE_OUTPUT = r"\.(LargerThenCoverage-[0-9]+|CSV-Mapped)\.parquet[^/]*/"


def extracted_path(source_path: str, coverage: int, out_dir: str | None = None) -> str:
    """``<source>.LargerThenCoverage-<coverage>.parquet``, optionally placed in ``out_dir``."""
    name = f"{source_path.rstrip('/')}.LargerThenCoverage-{coverage}.parquet"
    return posixpath.join(out_dir, posixpath.basename(name)) if out_dir else name


def mapped_path(source_path: str, out_dir: str | None = None) -> str:
    """``<source>.CSV-Mapped.parquet``, optionally placed in ``out_dir``."""
    name = f"{source_path.rstrip('/')}.CSV-Mapped.parquet"
    return posixpath.join(out_dir, posixpath.basename(name)) if out_dir else name


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a stored variant table, columns selected by name in the canonical order."""
    return spark.read.schema(VARIANT_SCHEMA).parquet(current(spark, path)).select(*VARIANT_COLUMNS)


def write_variants(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df``'s five variant columns, in order; return the path."""
    df.select(*VARIANT_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def extract_sink(df: DataFrame, source_path: str, coverage: int, out_dir: str | None = None) -> str:
    return write_variants(df, extracted_path(source_path, coverage, out_dir))


def mapped_sink(df: DataFrame, source_path: str, out_dir: str | None = None) -> str:
    return write_variants(df, mapped_path(source_path, out_dir))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _hadoop_fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path where nothing is yet."""
    fs, hpath = _hadoop_fs(spark, source)
    if not fs.rename(hpath, _hadoop_fs(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder and those above it where they are missing."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.mkdirs(hpath)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the published versions of the table at ``path``."""
    fs, folder = _hadoop_fs(spark, path)
    if not fs.exists(folder) or not fs.getFileStatus(folder).isDirectory():
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)]
    return [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]


def current(spark: SparkSession, path: str) -> str:
    """The folder that holds the newest version of the table at ``path``: ``path`` itself if none was published."""
    versions = _versions(spark, path)
    return f"{path.rstrip('/')}/version={max(versions)}" if versions else path


def publish(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` by ``df``, which may be derived from it; return the new version's folder.

    The new table is written whole to a hidden folder and appears as
    ``<path>/version=<n>`` by one rename.  At any time :func:`parquet_scan` finds
    a complete table, and a job that is reading the old version goes on
    undisturbed, as old versions stay until you remove them.  A run that dies
    leaves the table as it was.  One job at a time may publish to a table.  The
    folder of a version stands for its table here.
    """
    root = re.sub(r"/version=[0-9]+$", "", path.rstrip("/"))
    written = write_variants(df, f"{root}/_writing-{uuid.uuid4().hex}")
    version = f"{root}/version={max(_versions(spark, root), default=0) + 1}"
    rename(spark, written, version)
    return version


def place_all(spark: SparkSession, moves: dict[str, str]) -> list[str]:
    """Move variant tables to new paths, given as ``{path: source}``; return the paths.

    A table that is at a path is moved aside, to ``<path>.replaced-<id>``.  No
    folder at a source stands for a table without rows.
    """
    empty = None
    for path, source in moves.items():
        fs, folder = _hadoop_fs(spark, source)
        if not fs.exists(folder):
            empty = empty or write_variants(spark.createDataFrame([], VARIANT_SCHEMA), f"{source}.empty")
            copied = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
                fs, _hadoop_fs(spark, empty)[1], fs, folder, False, spark.sparkContext._jsc.hadoopConfiguration()
            )
            if not copied:
                raise OSError(f"could not write {source}")
        if exists(spark, path):
            rename(spark, path, f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}")
        rename(spark, source, path)
    return list(moves)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when a file below ``path`` is added, removed or written anew; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{row[1]}"
