"""Row proofs against a plain tree over all rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kargo.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """All levels of a tree over ``nodes``."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    out = []
    for level in levels[:-1]:
        run = place // 8 * 8
        out += [d for i, d in enumerate(level[run : run + 8], run) if i != place]
        place //= 8
    return out


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("page_levels", [1, 4])
def test_proofs_match_a_plain_tree(spark, page_levels):
    rng = random.Random(1)
    sizes = {None: 9, "": 1, "de": 600, "en": 64, "é": 8, **{f"x{i}": 2 for i in range(5)}}
    rows = [(lang, text) for lang, n in sizes.items() for text in rng.choices(["A b", "c", None, "", "É"], k=n)]
    rows = [(i, text, lang, "page") for i, (lang, text) in zip(rng.sample(range(5000), len(rows)), rows)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, place string").repartition(3)
    cols = [F.col(c) for c in ("doc_id", "lang", "text")]
    changed = merkle.row_digest(*cols[:2], F.lower("text"))
    got = {r.doc_id: r for r in merkle.verify_rows(df, "doc_id", "lang", merkle.row_digest(*cols), changed, page_levels).collect()}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf((i, lang, t)) for i, t, lang, _ in sorted(rows) if lang == g]) for g in groups}
    top = plain_tree([trees[g][-1][0] for g in groups])
    assert len(got) == len(rows)
    for place, g in enumerate(groups):
        for at, (i, text, lang, _) in enumerate(r for r in sorted(rows) if r[2] == g):
            row = got[i]
            assert (row.leaf, row.subroot, row.root) == (trees[g][0][at], trees[g][-1][0], top[-1][0])
            assert row.proof_sha256 == digest(*siblings(trees[g], at), *siblings(top, place))
            assert row.verified == (row.folded_root == row.root) == (text not in ("A b", "É"))


def test_one_row_no_rows_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, None, "t")], "doc_id long, lang string, text string")
    own = merkle.row_digest(F.col("doc_id"), F.col("text"))
    run = lambda d: merkle.verify_rows(d, "doc_id", "lang", own, own).collect()
    (row,) = run(df)
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("-1:t") and row.proof_sha256 == digest() and row.verified
    assert run(df.limit(0)) == []
    assert [r.verified for r in run(df.unionByName(df))] == [True, True]
