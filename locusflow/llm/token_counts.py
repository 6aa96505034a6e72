"""Token totals by source, language and tokenizer that are kept up to date by signed changes.

A ledger is a folder with one folder for each batch of changes.  A batch has
``entries``, signed counts per document: a new document adds its count, a deleted
one takes it back, a revised one does both.  Its ``deltas`` are their sums, so
that totals never need the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.bpe import SPLIT, read_ranks
from locusflow.llm.tables import stored
from locusflow.sources import storage

KEYS = ("source", "lang", "tokenizer")
#: Entries are dealt out by document, so that a change reads only those beside it.
BUCKETS = 32
ROWS = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long, batch string, kind string, bucket int"


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, source, lang, tokens)`` of every document; a null text has no tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        for batch in batches:
            tokens = [len(coder.encode_ordinary(text.as_py() or "")) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(tokens, pa.int64())], ["doc_id", "source", "lang", "tokens"]
            )

    columns = [F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("source", "lang", "text")]]
    return docs.select(*columns).mapInArrow(count, "doc_id long, source string, lang string, tokens long")


class TokenLedger:
    """The ledger in the shared folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        storage.make_folder(spark, self.path)

    def table(self, kind: str) -> DataFrame:
        """All ``entries`` or all ``deltas``."""
        return self.spark.read.schema(ROWS).parquet(self.path).where(F.col("kind") == kind)

    def commit(self, batch: str, tokenizer: str, counted: DataFrame, deleted: DataFrame | None = None) -> None:
        """Apply one batch of changes; a batch that was committed before changes nothing.

        ``counted`` has ``doc_id, source, lang, tokens`` of new and revised
        documents, ``deleted`` has the ``doc_id`` of removed ones.  A document in
        both is revised.  Of several rows for one document in a batch the one
        with the most tokens counts.  The batch is written aside and appears by
        one rename, so a run that stops half way leaves nothing and can be run
        again.  One batch at a time may be committed.
        """
        target = f"{self.path}/batch={quote(batch, safe='')}"
        if storage.exists(self.spark, target):
            return
        most = F.max(F.struct("tokens", "source", "lang")).alias("row")
        new = counted.groupBy("doc_id").agg(most).select(
            "doc_id", "row.source", "row.lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("docs"), "row.tokens"
        )
        new = stored(new.withColumn("bucket", _bucket()), "counted_tokens")
        changed = new.select("doc_id", "bucket")
        if deleted is not None:
            changed = changed.unionByName(deleted.select("doc_id").withColumn("bucket", _bucket()))
        changed = stored(changed.distinct(), "changed_documents")
        buckets = [row[0] for row in changed.select("bucket").distinct().collect()]  # at most BUCKETS
        live = (
            self.table("entries")
            .where(F.col("bucket").isin(buckets) & (F.col("tokenizer") == tokenizer))
            .join(changed, ["doc_id", "bucket"], "left_semi")
            .groupBy("doc_id", "bucket", *KEYS)
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .where("docs <> 0 OR tokens <> 0")
        )
        taken_back = live.withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")})
        writing = f"{self.path}/_writing-{uuid4().hex}"
        entries = new.unionByName(taken_back)
        entries.repartition("bucket").write.partitionBy("bucket").parquet(f"{writing}/kind=entries")
        written = self.spark.read.schema(ROWS).parquet(f"{writing}/kind=entries")
        sums = written.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        sums.withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{writing}/kind=deltas")
        storage.rename(self.spark, writing, target)

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, docs, tokens`` over all batches; a null source or language is a group of its own."""
        sums = self.table("deltas").groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        return sums.where("docs <> 0 OR tokens <> 0")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int")
