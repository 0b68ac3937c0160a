"""Prepare a document corpus for training: clean, drop near copies, mask secrets, mix sources, encode.

``STAGES`` are applied in order.  Each takes ``(spark, docs, folder)`` and works
on all that the stage before it kept; all but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kargo.llm import mixing, near_copies, quality, secrets
from kargo.llm.pieces import Pieces
from kargo.session import materialize


def with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and its length."""
    columns = docs.columns
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that are no prose, and documents that fail the quality rules."""
    return with_text(quality.keep_clean(docs), F.col("text"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_copies.first_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts."""
    return with_text(docs, secrets.mask_secrets(F.col("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text."""
    return docs.select("doc_id", "source", "lang", Pieces(spark).encode(F.col("text")).alias("ids"))


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
