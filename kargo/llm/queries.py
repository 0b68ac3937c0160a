"""Each operator applied to its whole table: functions of ``(spark, folder)``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kargo.llm import html_text, mixing, near_copies, neighbours, quality, scoring, secrets, urls, vector_codes, warc
from kargo.llm.pieces import Pieces
from kargo.session import fresh_work_dir, materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix(table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of the plain patterns, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    of_kind = lambda *kinds: F.filter("found", lambda s: s.kind.isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS],
        F.sha2(secrets.span_list(of_kind(*secrets.BASE_KINDS)), 256).alias("base_sha256"),
        secrets.span_list(F.col("found")).alias("spans"),
    )


# Hosts and paths whose verdict is set by hand.
HOST_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the url of every page.

    The number in a page's path is the document it was made into; that document's labels are the page's.
    """
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    pages = table(spark, folder, "pages").select("page_id", "url", F.regexp_extract(urls.path_of(F.col("url")), "/([0-9]{1,18})", 1).alias("doc"))
    labelled = pages.join(labels, F.expr("try_cast(doc AS long)") == F.col("doc_id"), "left")
    return urls.judge_urls(labelled, HOST_RULES, F.col("good")).select("row.page_id", "host", "path", "rule", "verdict", "template")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of copies and near copies of every document."""
    return near_copies.copy_classes(table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    coder = Pieces(spark)
    encoded = table(spark, folder, "documents").select("doc_id", "text", coder.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", coder.decode(F.col("ids")).eqNullSafe(F.col("text")).alias("restored")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; a seventh, chosen by a checksum of the id, is held out."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return scoring.score_texts(table(spark, folder, "documents"), checksum % 7 == 2)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    work = fresh_work_dir(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), f"{work}/streams")
    found = warc.read_records(warc.normalise(spark, f"{work}/streams", f"{work}/records"))
    return found.select(
        warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_of(F.col("refers_to")).alias("refers_to")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = table(spark, folder, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of every embedding, its error and that of all embeddings with its label."""
    coded, books = vector_codes.encode_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    coded = materialize(coded.select("row.vec_id", "row.label", code.alias("code"), "error"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
