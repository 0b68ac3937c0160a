"""Source targets against plain water-filling, and the words that a mix takes."""

import collections
import random

import pytest

from kargo.llm import mixing


def plain_targets(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left, target = set(), share * sum(sizes.values()), {}
    while True:
        rest = left - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0])
def test_targets_and_taken_words(spark, share):
    rng = random.Random(3)
    sources = [None, "", "a", "b", "é", "𝄞", "z"]
    rows = [(i, " ".join("w" * rng.randrange(1, 300)), rng.choice(sources), "extra") for i in range(900)]
    rows += [(900, None, "a", None), (901, "", "only empty", None), (None, "x y", "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mix(df, share=share).select("row.*", "source_size", "target", "copies").collect()
    again = mixing.mix(df.repartition(5), share=share).select("row.doc_id", "copies").collect()
    assert len(got) == len(rows)
    assert sorted((str(r.doc_id), r.copies) for r in got) == sorted((str(r.doc_id), r.copies) for r in again)
    words = lambda t: len((t or "").split())
    sizes, taken = collections.Counter(), collections.Counter()
    for i, t, s, _ in rows:
        sizes[s] += words(t)
    for r in got:
        taken[r.source] += words(r.text) * r.copies
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source]
    want = plain_targets(sizes, (5, 2, 1), share, 2)
    for r in got:
        assert r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 150


def test_better_documents_come_first(spark):
    df = spark.range(4000).selectExpr("id AS doc_id", "'some words here' AS text", "'s' AS source", "IF(id % 2 = 0, 4.0, 1.0) AS q")
    mixed = mixing.mixed(df, share=0.25, quality=df.q)
    assert mixed.columns == df.columns
    good = mixed.where("q > 1").count()
    assert 700 < good < 860 and mixed.count() == 1000


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
