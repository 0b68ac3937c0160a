"""Scores against plain counts, and the model as a probability over texts."""

import collections
import functools
import math
import re

import numpy as np

from kargo.llm import context_tree, scoring


def plain_score(texts: list[str], text: str) -> float:
    """log10 probability of ``text`` by the definition: a tree of dictionaries, one context at a time."""

    def steps(value):
        data = b"\xff" * context_tree.DEPTH + value.encode() + b"\xff"
        for i in range(context_tree.DEPTH, len(data)):
            context = data[i - context_tree.DEPTH : i][::-1]
            for bit in range(8):
                yield context, (data[i] | 256) >> (8 - bit), data[i] >> (7 - bit) & 1

    counts = collections.defaultdict(lambda: [0, 0])
    children = collections.defaultdict(set)
    for value in texts:
        for context, node, bit in steps(value):
            for depth in range(context_tree.DEPTH + 1):
                counts[context[:depth], node][bit] += 1
                children[context[:depth], node].add(context[: depth + 1])

    @functools.cache
    def weights(context, node):
        a, b = counts[context, node]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == context_tree.DEPTH:
            return own, 1.0
        below = sum(weights(c, node)[0] for c in children[context, node])
        return np.logaddexp(own, below) - math.log(2), 1 / (1 + math.exp(below - own))

    def one(context, node, depth=0, last=0.5):
        if depth > context_tree.DEPTH or (context[:depth], node) not in counts:
            return last
        a, b = counts[context[:depth], node]
        here, share = (b + 0.5) / (a + b + 1), weights(context[:depth], node)[1]
        return share * here + (1 - share) * one(context, node, depth + 1, here)

    return sum(math.log10(one(c, n) if bit else 1 - one(c, n)) for c, n, bit in steps(text))


def test_model_equals_a_plain_context_tree(spark):
    texts = ["the cat sat on the mat", "", "the hat  that\nthe cat", "日本語の文", "ab" * 40, "the cat sat on the mat"] * 3
    others = ["that cat", "", "the zebra", "日本", "ab" * 30 + " the", "\x00 \t"]
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(100 + i, t, True) for i, t in enumerate(others)]
    df = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    got = {r.doc_id: r for r in scoring.score_texts(df, df.out).collect()}
    for i, text, _ in rows:
        want = plain_score(texts, text)
        assert math.isclose(got[i].score, want, rel_tol=1e-9)
        assert math.isclose(got[i].bits_per_byte, -want * math.log2(10) / (len(text.encode()) + 1), rel_tol=1e-9)


def test_earlier_words_are_context(spark):
    """What follows "a" depends only on the word before it."""
    texts = ["up a x", "to a y"] * 40 + ["up a x", "up a y"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in scoring.score_texts(df, df.doc_id >= 80).collect()}
    assert got[80] > got[81] + 1


def test_rare_entries_are_joined(spark, monkeypatch):
    texts = [f"word{i % 7} other{i} the" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = lambda: {r.doc_id: (r.n_known, round(r.base_score, 9), round(r.score, 9)) for r in scoring.score_texts(df, df.doc_id % 5 == 0).collect()}
    want = scores()
    monkeypatch.setattr(scoring, "FREQUENT", 20)
    monkeypatch.setattr(context_tree, "FREQUENT", 20)
    assert scores() == want


def test_empty_table_and_long_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.score_texts(empty, empty.doc_id == 0).count() == 0
    long = spark.createDataFrame([(1, "é" * 500_000), (2, " " * 300_000), (3, None)], "doc_id long, text string")
    assert all(r.score < 0 for r in scoring.score_texts(long, long.doc_id == 2).collect())


def test_scores(spark):
    texts = [None, "", "The cat sat.", "the the CAT É é", "on  the\nmat"] + [f"the cat sat on mat {i % 9}" for i in range(200)]
    rows = [(i, t, i % 4 == 3, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, out boolean, score int")
    got = {r.doc_id: r for r in scoring.score_texts(df, df.out).collect()}
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")), None]
    seen = collections.Counter(w for _, t, out, _ in rows if not out for w in tokens(t))
    total = sum(seen.values())
    assert len(got) == len(rows)
    for i, t, out, _ in rows:
        r, own = got[i], tokens(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out, len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own), rel_tol=1e-9)
    assert got[0].score == got[1].score < 0
    # Held-out sentences like those learned from take well under two bits a byte.
    assert got[103].score > -0.3 * len(texts[103]) * 2
