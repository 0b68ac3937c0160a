"""Near copies against a brute-force comparison of all pairs of small texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kargo.llm import near_copies, shingles
from kargo.llm.graph import components


def shingle_set(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(texts):
    sets = [None if t is None else shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] is not None and texts[j] is not None and (
                texts[i] == texts[j] or len(sets[i] & sets[j]) >= 0.8 * max(1, len(sets[i] | sets[j]))
            ):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_hashes_tell_words_apart():
    texts = ["a b", "b\ta", None, "", "ab", " a  b ", "é𝄞 x", "x"]
    (data, offsets), = shingles.text_blocks(pa.array(["skip", *texts])[1:])
    hashes, bounds = shingles.word_hashes(data, offsets)
    by_text = [tuple(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    assert [len(h) for h in by_text] == [2, 2, 0, 0, 1, 2, 2, 1]
    assert by_text[0] == by_text[5] == by_text[1][::-1] and by_text[6][1] == by_text[7][0]
    assert len(set(hashes)) == 5


def test_classes_match_all_pairs(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    common = " ".join(word() for _ in range(60))
    texts = [None, None, "", "", "one", "one", "two words", "two  words"]
    for group in range(12):
        base = [word() for _ in range(200)]
        for copy in range(rng.choice([1, 2, 9])):
            new = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 60])):
                new[rng.randrange(200)] = word()
            texts.append(" ".join(new) if group % 3 else " ".join(new[:60]) + " " + common)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: r.class_id for r in near_copies.copy_classes(df.repartition(3)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_classes(texts)
    repeated = df.unionByName(df.limit(9))
    assert sorted(r.doc_id for r in near_copies.first_of_each(repeated).collect()) == sorted(set(got.values()))


def test_copies_are_found_among_texts_that_share_a_long_passage(spark):
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage, texts = words(168), []
    for _ in range(150):
        own = words(13)
        texts += [" ".join(passage + own + words(19)) for _ in range(2)]
    order = rng.sample(range(300), 300)
    df = spark.createDataFrame([(order[i], t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.copy_classes(df).collect()}
    assert [got[order[i]] for i in range(300)] == [min(order[i], order[i ^ 1]) for i in range(300)]


def test_members_of_a_large_group_meet_few_texts(spark):
    """Many random edits of one text: linked members end up in one class, though each is compared with few others."""
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(150)]
    texts = []
    for _ in range(500):
        new = list(base)
        for place in rng.sample(range(150), rng.randint(0, 8)):
            new[place] = str(rng.random())
        texts.append(" ".join(new))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.copy_classes(df).collect()}
    sets = [shingle_set(t) for t in texts]
    linked = [(i, j) for i in range(500) for j in range(i) if len(sets[i] & sets[j]) >= 0.82 * len(sets[i] | sets[j])]
    assert sum(got[i] == got[j] for i, j in linked) >= 0.99 * len(linked) > 1000


def test_later_texts_of_a_bucket_are_linked(spark):
    """Two texts that are alike share buckets only with an earlier text that is like neither."""
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:130] + [f"x{i}" for i in range(70)]), " ".join(words), " ".join([*words[:195], "y"])]
    sampler = spark.sparkContext.broadcast(near_copies.Sampler(np.zeros(near_copies.DF_BUCKETS)))
    df = spark.createDataFrame([(bytes([i]), t) for i, t in enumerate(texts)], "node binary, text string")
    nodes = df.select("node", near_copies.text_keys(F.col("text"), sampler).sketch.alias("sketch"))
    bucket = near_copies.met(df.select(F.lit(1).alias("key"), "node", F.col("node").alias("rank")))
    assert {(r.node, r.leader) for r in bucket.collect()} == {(b"\1", b"\0"), (b"\2", b"\0")}
    apart = near_copies.still_apart(bucket, spark.createDataFrame([], "node binary, root binary"), nodes, 0.6)
    found = near_copies.linked(apart, df, sampler, 0.8).collect()
    assert [{r.node, r.leader} for r in found] == [{b"\1", b"\2"}]


def test_no_link_of_a_large_group_is_lost(spark):
    """Edits of one text, most of them too far from the earliest texts: every linked pair is in one class."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(400):
        new = list(base)
        for place in rng.sample(range(200), rng.randint(2, 8)):
            new[place] = str(rng.random())
        texts.append(" ".join(new))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.copy_classes(df).collect()}
    sets = [shingle_set(t) for t in texts]
    linked = [(i, j) for i in range(400) for j in range(i) if len(sets[i] & sets[j]) >= 0.81 * len(sets[i] | sets[j])]
    assert len(linked) > 100 and all(got[i] == got[j] for i, j in linked)


def test_one_row_of_each_class_stays(spark):
    """Ids that repeat with other texts, missing ids, repeated rows and a column named as one of the operator's own."""
    rows = [(1, "a b c", "x"), (1, "d e f", "x"), (2, "a b c", "y"), (None, "d e f", "y"), (None, "g", "z"), (3, "h", "z"), (3, "h", "z"), (4, None, "z"), (5, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = near_copies.first_of_each(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "a b c", "x"), (1, "d e f", "x"), (None, "g", "z"), (3, "h", "z"), (4, None, "z"), (5, None, "z")], key=str)
    assert near_copies.first_of_each(df.limit(0)).collect() == []


def test_long_chains_are_one_component(spark):
    links = spark.range(60).selectExpr("id * 7 % 61 AS a", "(id + 1) * 7 % 61 AS b").where("a <> 21")
    roots = {r.node: r.root for r in components(links).collect()}
    chain = [i * 7 % 61 for i in range(61)]
    assert roots == {n: min(part) for part in (chain[: 4], chain[4:]) for n in part if len(part) > 1}
