"""Classes of documents that are copies or near copies of each other.

Texts are sets of five-word shingles, weighted by TF-IDF.  Improved consistent
weighted sampling draws a signature in which two texts agree in proportion to
their weighted Jaccard similarity.  Texts that agree on a whole band of samples
are candidates, and a pair counts only if the weighted Jaccard similarity of
the two whole texts reaches the threshold.

Equal texts are joined first.  Then every text of a bucket is compared with the
bucket's earliest one, which joins most members of a large group of copies at a
cost in proportion to its size.  Where a bucket still holds texts of several
classes, all pairs across these classes are compared as well, so no link between
two later texts is lost.

Where many texts share a long passage, whole bands say little about which of them
are copies.  So each text has further samples, drawn by the full inverse document
frequency: they come from what few texts have, and one in common makes a candidate.
A sketch of the samples then rules out pairs that are far from alike, before any
text is fetched.

Inverse document frequency comes from counts over all documents, kept in a fixed
number of hash buckets.  In the similarity itself it lowers a weight by 5 % at most:
a copied text is frequent because it is copied, and must not lose its likeness by that.

Defined cases: null texts are copies of nothing; equal texts without words are
copies of each other; shorter texts are one shingle of all their words.  The
class id is the smallest document id in the class, and null where a class has none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kargo.llm import shingles
from kargo.llm.graph import components
from kargo.llm.shingles import U64
from kargo.session import materialize

# Samples drawn, bands, samples that make a band, and samples that are keys by themselves.
SAMPLES, BANDS, BAND_SAMPLES, RARE_SAMPLES = 64, 24, 5, 32
# Sketches of texts at the threshold agree in fewer samples than this less than once in 10,000 cases.
SKETCH_MARGIN = 4
SPREAD = 4096  # pairs of one leader that a task compares
CELL = 1024  # texts of a bucket whose sketches are compared with those of as many others at once
PART = 512  # texts that are sent together to be compared with those of another part
DF_BUCKETS = 1 << 18
TRIPLES = 1 << 16


@dataclass(frozen=True)
class Sampler:
    """Fixed random numbers of the sampling, and the document frequencies that weigh shingles."""

    frequency: np.ndarray  # share of documents per hash bucket
    common: float = 0.01  # a shingle in fewer documents than this share has full weight
    lowest: float = 0.95

    def weights(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weight of each shingle: 1 for one that is rare and occurs once."""
        return (1 + np.log(counts)) * (self.lowest + (1 - self.lowest) * self.rarity(ids))

    def rarity(self, ids: np.ndarray) -> np.ndarray:
        """Inverse document frequency from 0, in every document, to 1."""
        share = np.maximum(self.frequency[(ids % U64(DF_BUCKETS)).astype(np.int64)], self.common)
        return np.log(share) / np.log(self.common)

    def signatures(self, keys: np.ndarray, weights: np.ndarray, n: int, samples: int) -> np.ndarray:
        """``samples`` draws for each of ``n`` texts; 0 for a text without shingles."""
        out = np.zeros((n, samples), np.uint32)
        if not len(keys):
            return out
        places, ids = shingles.text_places(keys), shingles.shingle_ids(keys)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        rng = np.random.default_rng(11)
        r, c = rng.gamma(2, 1, (2, TRIPLES))
        beta = rng.random(TRIPLES)
        # ln(a) for weight 1 as the upper half of a sortable number; the lower half names the shingle and breaks ties.
        order = lambda ln_a: (ln_a + 1000).astype(np.float32).view(np.uint32).astype(U64) << U64(32)
        plain = order(np.log(c) - r * (1 - beta))
        other = np.flatnonzero(np.abs(weights - 1) > 1e-9)
        ln_weight = np.log(weights[other])
        for k, factor in enumerate(rng.integers(1 << 62, 1 << 63, samples, dtype=np.int64).astype(U64) | U64(1)):
            h = ids * factor
            h = (h ^ (h >> U64(31))) * factor
            triple = (h >> U64(48)).astype(np.int64)
            name = (h >> U64(16)) & U64(0xFFFFFFFF)
            draw = plain[triple] | name
            if len(other):
                i = triple[other]
                step = np.floor(ln_weight / r[i] + beta[i])
                own = (name[other] + step.astype(np.int64).astype(U64) * U64(0x9E3779B1)) & U64(0xFFFFFFFF)
                draw[other] = order(np.log(c[i]) - r[i] * (step - beta[i] + 1)) | own
            out[places[first], k] = np.minimum.reduceat(draw, first).astype(np.uint32)
        return out


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band: a hash of ``rows`` of the samples."""
    rng = np.random.default_rng(12)
    keys = np.zeros((len(signatures), bands), U64)
    for band in range(bands):
        key = np.full(len(signatures), band, U64)
        for sample in rng.permutation(signatures.shape[1])[:rows]:
            key = shingles.mixed(key * U64(shingles.BASE) + signatures[:, sample].astype(U64))
        keys[:, band] = key
    return keys.view(np.int64)


def as_lists(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    """Rows of keys as lists; empty where ``present`` is false."""
    sizes = np.where(present, rows.shape[1], 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(rows[present].ravel()))


def shingle_frequency(docs: DataFrame, text: str) -> np.ndarray:
    """Share of all documents that hold a shingle of each hash bucket, a table of fixed size."""

    def count(batches):
        counts, n = np.zeros(DF_BUCKETS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for block in shingles.text_blocks(batch.column(0)):
                ids = shingles.shingle_ids(shingles.shingle_table(*block)[0])
                counts += np.bincount((ids % U64(DF_BUCKETS)).astype(np.int64), minlength=DF_BUCKETS)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(there, -1)), pa.array(np.append(counts[there], n))], ["bucket", "n"])

    found = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    buckets, n = found["bucket"].to_numpy(), found["n"].to_numpy()
    out = np.zeros(DF_BUCKETS)
    out[buckets[buckets >= 0]] = n[buckets >= 0]
    return out / max(1, n[buckets < 0].sum())


def text_keys(text: Column, sampler) -> Column:
    """Keys under which a text meets others, and a sketch of it; ``sampler`` is a broadcast ``Sampler``."""

    @F.arrow_udf("keys array<long>, sketch binary")
    def sign(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.struct([("keys", pa.list_(pa.int64())), ("sketch", pa.binary())]))]
        for data, offsets in shingles.text_blocks(texts):
            found, counts = shingles.shingle_table(data, offsets)
            ids, n = shingles.shingle_ids(found), len(offsets) - 1
            signed = sampler.value.signatures(found, sampler.value.weights(ids, counts), n, SAMPLES)
            rare = sampler.value.signatures(found, np.maximum(sampler.value.rarity(ids), 0.01), n, RARE_SAMPLES).astype(U64)
            rare = shingles.mixed(rare + (np.arange(1, RARE_SAMPLES + 1, dtype=U64) << U64(32))).view(np.int64)
            present = np.zeros(n, bool)
            present[shingles.text_places(found)] = True
            keys = as_lists(np.hstack([band_keys(signed, BANDS, BAND_SAMPLES), rare]), present)
            sketch = pa.array([row.tobytes() for row in signed.astype(np.uint8)], pa.binary())
            out.append(pa.StructArray.from_arrays([keys, sketch], ["keys", "sketch"]))
        return pa.concat_arrays(out)

    return sign(text)


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of samples in which two sketches agree."""
    both = [np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, SAMPLES) for side in (left, right)]
    return pa.array((both[0] == both[1]).mean(1))


def compared(pairs: DataFrame, sampler) -> DataFrame:
    """Weighted Jaccard similarity of ``text`` and ``other``."""

    def compare(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], similarity(part.column(2), part.column(3), sampler.value)], ["node", "leader", "similarity"])

    return pairs.select("node", "leader", "text", "other").mapInArrow(compare, "node binary, leader binary, similarity double")


def weighed(texts: pa.Array, sampler: Sampler) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of up to ``2 ** DOC_BITS`` texts, each with its text's place in the upper bits, and their weights."""
    keys, weights, done = [np.zeros(0, U64)], [np.zeros(0)], 0
    for data, offsets in shingles.text_blocks(texts):
        found, counts = shingles.shingle_table(data, offsets)
        keys.append(found + (U64(done) << U64(64 - shingles.DOC_BITS)))
        weights.append(sampler.weights(shingles.shingle_ids(found), counts))
        done += len(offsets) - 1
    return np.concatenate(keys), np.concatenate(weights)


def similarity(left: pa.Array, right: pa.Array, sampler: Sampler) -> pa.Array:
    keys, weights = map(np.concatenate, zip(weighed(left, sampler), weighed(right, sampler)))
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    same = np.flatnonzero(keys[1:] == keys[:-1])
    shared = np.bincount(shingles.text_places(keys[same]), np.minimum(weights[same], weights[same + 1]), len(left))
    total = np.bincount(shingles.text_places(keys), weights, len(left)) - shared
    return pa.array(shared / np.maximum(total, 1e-12))


def alike_within(texts: pa.Array, left: np.ndarray, right: np.ndarray, sampler: Sampler) -> np.ndarray:
    """Weighted Jaccard similarity of pairs of ``texts``, given by their places."""
    keys, weights = weighed(texts, sampler)
    place, n = shingles.text_places(keys), len(texts)
    name = np.unique(shingles.shingle_ids(keys), return_inverse=True)[1]
    total, out = np.bincount(place, weights, n), np.zeros(len(left))
    order = np.argsort(left, kind="stable")
    for pairs in np.split(order, np.flatnonzero(np.diff(left[order])) + 1):
        one, others = left[pairs[0]], right[pairs]
        own, own_weight = place == one, np.zeros(len(keys))
        own_weight[name[own]] = weights[own]
        shared = np.bincount(place, np.minimum(weights, own_weight[name]), n)[others]
        out[pairs] = shared / np.maximum(total[one] + total[others] - shared, 1e-12)
    return out


def linked(pairs: DataFrame, texts: DataFrame, sampler, min_similarity: float) -> DataFrame:
    """Those of many ``pairs`` (``node``, ``leader``) whose texts reach the threshold.

    Texts are dealt out in parts, and the pairs of two parts are compared in one
    task.  So a text with many pairs is sent once for each part, not for each pair.
    """

    def compare(batches):
        for batch in batches:
            for listed, sent in zip(*batch.columns):
                nodes, sides = sent.values.field("node"), [listed.values.field(name) for name in ("node", "leader")]
                place = {node: i for i, node in enumerate(nodes.to_pylist())}
                left, right = (np.array([place[node] for node in side.to_pylist()]) for side in sides)
                near = pa.array(alike_within(sent.values.field("text"), left, right, sampler.value) >= min_similarity)
                yield pa.RecordBatch.from_arrays([side.filter(near) for side in sides], ["node", "leader"])

    ends = F.explode(F.array("node", "leader")).alias("node")
    parts = pairs.select(ends).distinct().count() // PART + 1
    part = lambda side: F.pmod(F.xxhash64(side), F.lit(parts))
    dealt = pairs.select(part("node").alias("i"), part("leader").alias("j"), "node", "leader")
    listed = dealt.groupBy("i", "j").agg(F.collect_list(F.struct("node", "leader")).alias("pairs"))
    sent = dealt.select("i", "j", ends).distinct().join(texts.hint("merge"), "node").groupBy("i", "j").agg(F.collect_list(F.struct("node", "text")).alias("texts"))
    return listed.join(sent, ["i", "j"]).select("pairs", "texts").mapInArrow(compare, "node binary, leader binary")


def met(members: DataFrame) -> DataFrame:
    """Members of every bucket (``key``, ``node``, ``rank``) that has several, each with the bucket's earliest text as ``leader``."""
    leaders = members.groupBy("key").agg(F.min(F.struct("rank", "node")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return members.join(leaders, "key").select("key", "node", F.col("first.node").alias("leader")).where("node <> leader")


def still_apart(members: DataFrame, roots: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Pairs (``node``, ``leader``) of a bucket's members in different classes whose sketches agree in a share of ``least``.

    A bucket is cut into parts, and every two parts meet in one task, so that a
    task's memory does not depend on the size of the bucket.
    """

    def pairs(batches):
        for batch in batches:
            for cell in batch.column(0):
                nodes, of, sketch = (cell.values.field(name) for name in ("node", "root", "sketch"))
                of = of.dictionary_encode().indices.to_numpy(zero_copy_only=False)
                signed = np.frombuffer(b"".join(sketch.to_pylist()), np.uint8).reshape(-1, SAMPLES).T.copy()
                for at in range(0, len(of), 256):
                    agreed = np.zeros((len(of[at : at + 256]), len(of)), np.uint8)
                    for sample in signed:
                        agreed += sample[at : at + 256, None] == sample
                    left, right = np.nonzero((agreed >= least * SAMPLES) & (of[at : at + 256, None] < of))
                    yield pa.RecordBatch.from_arrays([nodes.take(pa.array(left + at)), nodes.take(pa.array(right))], ["node", "leader"])

    placed = members.select("key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = materialize(placed)
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / CELL).alias("parts"))
    dealt = placed.join(mixed.where("low <> high").select("key", "parts"), "key").join(sketches, "node")
    part, other = F.pmod(F.xxhash64("node"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = dealt.select("key", F.struct("node", "root", "sketch").alias("text"), part.alias("part"), other.alias("other"))
    cells = dealt.groupBy("key", F.least("part", "other"), F.greatest("part", "other")).agg(F.collect_list("text").alias("texts"))
    return cells.select("texts").mapInArrow(pairs, "node binary, leader binary").distinct()


def with_both(pairs: DataFrame, values: DataFrame, name: str, other: str) -> DataFrame:
    """``pairs`` with the value (``node``, ``name``) of the node, and as ``other`` that of its leader.

    A leader of many texts is copied for every ``SPREAD`` of them, so that they need not meet in one task.
    """
    parts = materialize(pairs.groupBy("leader").agg(F.ceil(F.count("*") / SPREAD).alias("parts")))
    leading = values.join(parts.withColumnRenamed("leader", "node"), "node").select(
        F.col("node").alias("leader"), F.col(name).alias(other), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    dealt = pairs.join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).drop("parts")
    return dealt.join(leading, ["leader", "part"]).join(values, "node").select("node", "leader", name, other)


def texts_of(named: DataFrame, pairs: DataFrame) -> DataFrame:
    """The text of every node of ``pairs``, once."""
    wanted = pairs.select("node").unionByName(pairs.select(F.col("leader").alias("node"))).distinct()
    # The list of candidates grows with the corpus, so it is never broadcast.
    return materialize(named.select("node", "text").join(wanted.hint("merge"), "node", "left_semi").dropDuplicates(["node"]))


def classed(docs: DataFrame, text: str = "text", min_similarity: float = 0.8) -> DataFrame:
    """(``doc_id``, ``node``, ``root``, ``class_id``) for every row of ``docs``: hashes of its text and of its class."""
    sampler = docs.sparkSession.sparkContext.broadcast(Sampler(shingle_frequency(docs, text)))
    named = docs.select("doc_id", F.unhex(F.md5(text)).alias("node"), F.col(text).alias("text"))
    signed = materialize(named.withColumn("signed", text_keys(F.col("text"), sampler)).select("doc_id", "node", "signed.*"))
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("rank"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")
    )
    nodes = materialize(nodes)
    sketches = nodes.select("node", "sketch")
    members = materialize(met(nodes.select(F.explode("keys").alias("key"), "node", "rank")))
    least = min_similarity - SKETCH_MARGIN * (min_similarity * (1 - min_similarity) / SAMPLES) ** 0.5
    pairs = materialize(members.select("node", "leader").distinct())
    alike = with_both(pairs, sketches, "sketch", "other").where(likeness("sketch", "other") >= least)
    alike = materialize(alike.select("node", "leader"))
    links = compared(with_both(alike, texts_of(named, alike), "text", "other"), sampler).where(F.col("similarity") >= min_similarity)
    roots = materialize(components(links.select(F.col("node").alias("a"), F.col("leader").alias("b"))))
    apart = materialize(still_apart(members, roots, sketches, least))
    later = materialize(linked(apart, texts_of(named, apart), sampler, min_similarity))
    if not later.isEmpty():
        roots = components(roots.unionByName(later.select("node", F.col("leader").alias("root"))).toDF("a", "b"))
    first = nodes.select("node", "rank").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = first.groupBy("root").agg(F.min("rank").alias("class_id"))
    of_node = first.select("node", "root").join(classes, "root").select("node", "root", "class_id")
    alone = F.unhex(F.md5(F.concat(F.lit("no text "), F.coalesce(F.col("doc_id").cast("string"), F.lit("-")))))
    return signed.select("doc_id", "node").join(of_node, "node", "left").select(
        "doc_id", "node", F.coalesce("root", alone).alias("root"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
    )


def copy_classes(docs: DataFrame, text: str = "text", min_similarity: float = 0.8) -> DataFrame:
    """(``doc_id``, ``class_id``) for every row of ``docs``."""
    return classed(docs, text, min_similarity).select("doc_id", "class_id")


def first_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row of each class of copies, that with the smallest id.

    Rows are told apart by id and text, so different texts under one id don't stand
    for each other.  Of rows that repeat both, one stays.
    """
    rows = materialize(classed(docs, text).groupBy("doc_id", "node", "root").agg(F.count("*").alias("n")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")
    first = rows.groupBy("root").agg(F.min(order).alias("first"))
    rows = materialize(rows.join(first, "root").select(F.col("doc_id").alias("of"), F.col("node").alias("hash"), "n", order.eqNullSafe(F.col("first")).alias("stays")))
    named = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(text)).alias("node"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of")) & F.col("node").eqNullSafe(F.col("hash"))
    kept = named.join(rows.where("NOT stays"), same, "left_anti")
    repeated = rows.where("stays AND n > 1")
    if not repeated.isEmpty():
        once = kept.join(repeated, same, "left_semi").groupBy("row.doc_id", "node").agg(F.first("row").alias("row")).select("row", "node")
        kept = kept.join(repeated, same, "left_anti").unionByName(once)
    return kept.select("row.*")
