"""The text operators applied to the tables of one folder.

Every function takes a session and the folder's path and returns a DataFrame
over the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.llm import personal_data as pii
from finplan.llm import decontamination, divergence, line_cleaning, mixing, near_duplicates, pieces, quality_model, secrets, token_counts as tokens, toxicity as tox, warc, whitening
from finplan.session import shared_dir

TOXIC_SCORE = 0.3
GOOD_SCORE = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the share that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = tox.train(docs, table(spark, folder, "labels").where(~held_out(4, 2)))
    return tox.toxicity(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from labels outside the held-out third."""
    docs = table(spark, folder, "documents")
    weights = quality_model.train(docs, table(spark, folder, "labels").where(~held_out(3, 1)))
    return quality_model.quality(docs, weights).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.token_counts(table(spark, folder, "documents"), path)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return pii.digest(pii.personal_data(table(spark, folder, "documents")))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it survives line cleaning."""
    docs = table(spark, folder, "documents")
    return line_cleaning.judged(docs).select("doc_id", *line_cleaning.STATISTICS, "base_failed", "kept", "kept_share")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials or random strings."""
    return secrets.digest(secrets.find_secrets(table(spark, folder, "documents")))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies or near copies of one another."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items, one row per item found."""
    found = decontamination.leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a newly written web archive says."""
    root = f"{shared_dir(spark, 'archives')}/{uuid.uuid4().hex}"
    warc.write(table(spark, folder, "pages"), root)
    return warc.read(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces and back: the number of pieces and digests of the ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(table(spark, folder, "documents"), path)
    back = pieces.decode(encoded, path, keep=("doc_id", "ids"))
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and which terms each favours."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the components that explain most of the variance, each with variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings"))
