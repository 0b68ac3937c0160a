"""Ranks of rows against plain sorting."""

import random

from kargo.operators.windows import ranked_rows


def test_ranks_over_text_keys(spark):
    rng = random.Random(4)
    groups = [None, "a", "B", "é"] + ["hot"] * 8
    rows = [(rng.choice(groups), "".join(rng.choices("abZ", k=rng.randint(0, 9))), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string, id long").repartition(5)
    got = ranked_rows(df, ["g"], ["k", "id"], "rank", size="n").collect()
    assert len(got) == len(rows)
    for group in set(groups):
        want = sorted((k.encode(), i) for g, k, i in rows if g == group)
        found = sorted((r.rank, r.n, r.k.encode(), r.id) for r in got if r.g == group)
        assert found == [(place, len(want), *row) for place, row in enumerate(want)]
    assert sorted(r["rank"] for r in ranked_rows(df, [], ["id"], "rank").collect()) == list(range(3000))


def test_ranks_of_no_rows_and_equal_rows(spark):
    df = spark.createDataFrame([("a", 1)] * 5, "g string, k long")
    assert sorted(r["rank"] for r in ranked_rows(df, ["g"], ["k"], "rank").collect()) == [0, 1, 2, 3, 4]
    assert ranked_rows(df.limit(0), ["g"], ["k"], "rank").collect() == []
