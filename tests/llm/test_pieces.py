"""Encoding against the model's own encoder, and exact round trips."""

import random
import time

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from kargo.llm import pieces

ODD = [
    "", " ", "  ", "   hello  world ", "a", "\n", " \n x\n\ny", "\t\x00tab", "é𝄞 ê 日本語 текст", "x" * 40, "aaaa aaa aa", "</s> <0x41> <unk>",
    "don't stop-believing... 12,345.67", "        indented    code", "thththe ththe",
]


def test_ids_equal_the_models_own(spark):
    rng = random.Random(4)
    syllables = ["th", "the", "en", "tion", "é", "ing", "er", " ", " ", ". ", "A", "n", "\n", "ß", "1", "|", "  "]
    texts = ODD + ["".join(rng.choices(syllables, k=rng.randrange(200))) for _ in range(300)]
    own = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    model = pieces.PieceModel(pieces.default_model())
    flat, sizes = model.encode(pa.array(texts))
    got = [x.tolist() for x in np.split(flat, np.cumsum(sizes)[:-1])]
    want = own.encode(texts)
    assert [t for t, a, b in zip(texts, got, want) if a != b] == []

    marked = [*texts, None, f"literal {pieces.SPACE} mark  {pieces.SPACE}{pieces.SPACE}x", None]
    df = spark.createDataFrame(list(enumerate(marked)), "doc_id long, text string")
    coder = pieces.Pieces(spark)
    back = df.withColumn("ids", coder.encode(F.col("text"))).withColumn("back", coder.decode(F.col("ids"))).collect()
    assert [r.back for r in sorted(back)] == marked
    assert [r.ids is None for r in sorted(back)] == [t is None for t in marked]


def test_unigram_path_has_the_largest_sum():
    model = pieces.PieceModel(pieces.default_model())
    model.merges = False  # the same pieces as a unigram model with made-up scores
    rng = np.random.default_rng(1)
    model.score = np.log(rng.random(len(model.score)))
    word = pieces.SPACE + "thertioning"

    def best(rest):
        if not rest:
            return 0.0
        return max(model.score[model.piece[rest[:k]]] + best(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in model.piece)

    ids, _ = model.viterbi(pieces.code_points([word]))
    assert np.isclose(model.score[ids].sum(), best(word))
    assert b"".join(model.text[i] for i in ids).decode() == word.replace(pieces.SPACE, " ")


def test_long_texts_take_seconds_and_keep_their_ids():
    rng = random.Random(9)
    letters = lambda chars, n: "".join(rng.choices(chars, k=n))
    texts = [" " * 100_000 + "x", letters("的一是不了人我在有他这中大来上国", 100_000), letters("thenigsor", 40_000), letters("ab ", 50_000), pieces.SPACE * 2000]
    model = pieces.PieceModel(pieces.default_model())
    start = time.monotonic()
    flat, sizes = model.encode(pa.array(texts))
    assert time.monotonic() - start < 20
    own = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    assert [x.tolist() for x in np.split(flat, np.cumsum(sizes)[:-1])][:4] == own.encode(texts[:4])
