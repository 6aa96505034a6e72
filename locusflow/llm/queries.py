"""The operators applied to whole tables: functions of ``(spark, tables_dir)``.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<table>.parquet``.  Tokenizer files are found by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm import automaton, bpe, embeddings, language, lines, mixing, ngrams, quality, simhash, warc
from locusflow.llm.tables import id_bucket

TOKENIZER = "byte_bpe_50k"
WORD_TOKENIZER = "word_bpe_49k.json"


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.tiktoken")


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    encoded = bpe.encode(read(spark, tables_dir, "documents"), ranks_path())
    return bpe.decode(encoded, ranks_path()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by the tokenizer whose tokens end words, decode it again, and return digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return automaton.encode(read(spark, tables_dir, "documents"), path, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by id, is held out from training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_bucket("doc_id", 4) == 2
    found = language.predict(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes from each document."""
    return mixing.mix(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.rate_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language model scores of every document; a tenth of them, by id, is held out from training."""
    docs, held_out = read(spark, tables_dir, "documents").select("doc_id", "text"), id_bucket("doc_id", 10) == 0
    scores = ngrams.score(docs, ngrams.train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that near-duplicate line removal takes out, with the line that stays for each."""
    return lines.repeated_lines(read(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return embeddings.near_duplicates(read(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives with revisit records and return the headers read back."""
    records = warc.archive_pages(spark, read(spark, tables_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
