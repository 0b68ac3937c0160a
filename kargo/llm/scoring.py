"""Score whole texts with a context-tree model and with smoothed word counts.

Words, and the pieces that the context tree scores, are told apart by hash.  Those
that make up at least one in 2**22 of all are at most 2**22 many and are
broadcast; all others are joined to their values.

Defined cases: null text counts as empty and is scored as such; without any
training text every byte and word is unseen; repeated rows get the same scores; long texts
and words without white space are cut into pieces; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kargo.llm import context_tree
from kargo.llm.context_tree import FREQUENT
from kargo.llm.shingles import LOWER, text_blocks, word_hashes
from kargo.session import materialize


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """(``word``, ``n``): hash and number of every lower-cased word."""

    def count(batches):
        for batch in batches:
            hashes = [word_hashes(LOWER[data], offsets)[0] for data, offsets in text_blocks(batch.column(0))]
            words, n = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def found(items: np.ndarray, bounds: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Per text: how many of its items are ``known``, the sum of their values, and the other items."""
    size = len(bounds) - 1
    text_of = np.repeat(np.arange(size), np.diff(bounds))
    place = np.minimum(np.searchsorted(known, items), max(0, len(known) - 1))
    hit = known[place] == items if len(known) else np.zeros(len(items), bool)
    others = np.concatenate([[0], np.cumsum(np.bincount(text_of[~hit], minlength=size))])
    sums = np.bincount(text_of[hit], values[place[hit]], size).astype(float)
    return np.bincount(text_of[hit], minlength=size), sums, pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(items[~hit]))


def score_texts(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """One row per row of ``docs``, which has ``doc_id``: the model's ``score``, and the word counts' ``base_score``.

    ``bits_per_byte`` is the model's code length, the end of the text counted as a byte.
    Rows where ``held_out`` is true are scored but not learned from.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    training = rows.where("NOT held_out")
    counts = materialize(word_counts(training, "text"))
    texts = training.count()
    n_words, n_kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = n_words + texts, n_kinds + (texts > 0)
    words = counts.select("word", F.col("n").alias("uses"), F.log10(F.col("n") + 1).alias("value"))
    pieces = materialize(context_tree.piece_scores(rows)).withColumnRenamed("piece", "word")
    n_pieces = pieces.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]

    def split(table, uses):
        """Frequent entries as arrays for all tasks, and the table of the others."""
        often = F.col("uses") * FREQUENT >= F.lit(uses)
        frequent = table.where(often).select("word", "value").orderBy("word").toArrow()
        return (frequent["word"].to_numpy(), frequent["value"].to_numpy()), table.where(~often).select("word", "value")

    (known_words, rare_words), (known_pieces, rare_pieces) = split(words, n_words), split(pieces, n_pieces)
    shared = context.broadcast((known_words, known_pieces))
    names = ["doc_id", "held_out", "n_tokens", "n_bytes", "n_frequent", "logs", "words", "score", "pieces"]

    def score(batches):
        for batch in batches:
            at = 0
            for data, offsets in text_blocks(batch.column(2)):
                size = len(offsets) - 1
                hashes, bounds = word_hashes(LOWER[data], offsets)
                n, logs, words = found(hashes.view(np.int64), bounds, *shared.value[0])
                _, scores, pieces = found(*context_tree.piece_hashes(data, offsets), *shared.value[1])
                columns = [*(c.slice(at, size) for c in batch.columns[:2]), *map(pa.array, (np.diff(bounds) + 1, np.diff(offsets) + 1, n, logs)), words, pa.array(scores), pieces]
                yield pa.RecordBatch.from_arrays(columns, names)
                at += size

    kinds_of = [rows.schema["doc_id"].dataType.simpleString(), "boolean", "long", "long", "long", "double", "array<long>", "double", "array<long>"]
    scored = materialize(rows.mapInArrow(score, ", ".join(map(" ".join, zip(names, kinds_of)))).withColumn("row", F.monotonically_increasing_id()))

    def rest(column, table):
        """Number and summed values of each row's rare entries."""
        rare = scored.select("row", F.explode(column).alias("word")).join(table, "word")
        return rare.groupBy("row").agg(F.count("*").alias(f"n_{column}"), F.sum("value").alias(f"rare_{column}"))

    ends = np.log10(texts + 1)
    or_none = lambda name: F.coalesce(name, F.lit(0))
    score_all = F.col("score") + or_none("rare_pieces")
    return scored.join(rest("words", rare_words), "row", "left").join(rest("pieces", rare_pieces), "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + or_none("n_words") + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + or_none("rare_words") + F.lit(float(ends)) - F.col("n_tokens") * F.lit(float(np.log10(total + kinds + 1)))).alias("base_score"),
        score_all.alias("score"),
        (score_all * F.lit(-float(np.log2(10))) / F.col("n_bytes")).alias("bits_per_byte"),
    )
