"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a sample of at most about ``SAMPLE`` vectors; every vector
is then put into a leaf.  A query visits leaves best first: a priority queue
holds nodes by the inner product of query and centre.  How many leaves are
visited is calibrated: for ``PROBES`` queries the true neighbours are found by
comparing with all vectors, and the visits are widened until the leaves visited
hold ``recall`` of them.

Leaves meet their queries in blocks of bounded size, so a crowded leaf is spread
over many tasks.  Of equal vectors only the ``k + 1`` smallest ids can be among
a query's ``k`` nearest, so no others are compared.

Defined cases: rows without an id and vectors that are null, zero, of another
length than most, or hold null or non-finite numbers take no part; ties go to
the smaller id; a query with fewer than ``k`` candidates gets all of them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kargo.session import materialize

SAMPLE, PROBES, BRANCHES, LEAF_SIZE, BLOCK = 20_000, 128, 8, 64, 4096
FOUND = "query_id long, vec_id long, score double"


def rows_of(vectors: pa.Array) -> np.ndarray:
    """A list column as a matrix of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, passes: int = 8) -> np.ndarray:
    """Centres of at most ``k`` non-empty clusters."""
    centres = np.unique(points[rng.choice(len(points), min(k, len(points)), replace=False)], axis=0)
    for _ in range(passes):
        label = nearest(points, centres)
        counts = np.bincount(label, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, label, points)
        centres = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


@dataclass
class Tree:
    """Centres of all nodes, and the children of each; a node without children is a leaf."""

    centres: np.ndarray
    children: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, seed: int = 5) -> Tree:
        rng = np.random.default_rng(seed)
        centres, children, open_nodes = [points.mean(0)], [np.zeros(0, int)], [(0, points)]
        while open_nodes:
            node, inside = open_nodes.pop()
            if len(inside) <= LEAF_SIZE:
                continue
            found = k_means(inside, BRANCHES, rng)
            if len(found) < 2:
                continue
            label = nearest(inside, found)
            children[node] = np.arange(len(centres), len(centres) + len(found))
            for i, centre in enumerate(found):
                open_nodes.append((len(centres), inside[label == i]))
                centres.append(centre)
                children.append(np.zeros(0, int))
        return cls(np.array(centres), children)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Leaf of each vector: from the root, always the nearest child."""
        at, todo = np.zeros(len(points), int), [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            at[rows] = node
            if len(below := self.children[node]) and len(rows):
                label = nearest(points[rows], self.centres[below])
                todo += [(child, rows[label == i]) for i, child in enumerate(below)]
        return at

    def best_first(self, near: np.ndarray):
        """Leaves in the order in which a query visits them; ``near`` is its inner product with every centre."""
        queue = [(-near[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if len(self.children[node]):
                for child in self.children[node]:
                    heapq.heappush(queue, (-near[child], int(child)))
            else:
                yield node


def best_pairs(query_ids, queries, ids, vectors, k: int) -> pa.RecordBatch:
    """The ``k`` best of ``vectors`` for every query, itself excluded."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None]] = -np.inf
    if len(ids) > k:
        edge = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        margin = 1e-9 * (np.abs(edge) + 1)
        row, col = np.nonzero((scores >= (edge - margin)[:, None]) & (scores > -np.inf))
    else:
        row, col = np.nonzero(scores > -np.inf)
    exact = (queries[row] * vectors[col]).sum(1)  # the same sum for equal vectors, wherever they stand
    order = np.lexsort((ids[col], -exact, row))
    row, col, exact = row[order], col[order], exact[order]
    first = np.searchsorted(row, row)
    top = np.arange(len(row)) - first < k
    return pa.RecordBatch.from_arrays([pa.array(query_ids[row[top]]), pa.array(ids[col[top]]), pa.array(exact[top])], ["query_id", "vec_id", "score"])


def ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def usable(table: DataFrame, vector: str) -> DataFrame:
    """(``vec_id``, ``vector``) of the rows that take part."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = table.where(F.col("vec_id").isNotNull() & v.isNotNull()).where(finite).select("vec_id", v.alias("vector"))
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (most["size"] if most else 0))


def calibrated_visits(tree: Tree, vectors: DataFrame, probes: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> int:
    """Leaves that a query must visit so that they hold ``recall`` of the true neighbours of the probes."""

    def compare(batches):
        for batch in batches:
            if batch.num_rows:
                yield best_pairs(*probes, batch.column(0).to_numpy(), rows_of(batch.column(1)), k)

    true = ranked(vectors.select("vec_id", "vector").mapInArrow(compare, FOUND), k).join(vectors.select("vec_id", "leaf"), "vec_id").toArrow()
    near = probes[1] @ tree.centres.T
    place = {int(q): {leaf: i for i, leaf in enumerate(tree.best_first(row))} for q, row in zip(probes[0], near)}
    needed = sorted(place[q][leaf] + 1 for q, leaf in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist()))
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def nearest_neighbours(table: DataFrame, is_query: Column, vector: str = "embedding", k: int = 20, recall: float = 0.97) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``) of the ``k`` nearest found for each row where ``is_query`` is true."""
    spark = table.sparkSession
    everything = materialize(usable(table, vector))
    n = everything.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    part = lambda size, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)) < size
    sample = everything.where(part(SAMPLE, 1)).orderBy("vec_id").toArrow() if n > SAMPLE else everything.orderBy("vec_id").toArrow()
    tree = Tree.fit(rows_of(sample["vector"].combine_chunks()))
    shared = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaves(rows_of(vectors)), pa.int32())

    same = Window.partitionBy("vector").orderBy("vec_id")
    placed = everything.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    placed = materialize(placed.withColumn("leaf", leaf("vector")))
    asked = everything.where(is_query)
    n_asked = max(1, asked.count())
    probe = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(n_asked)) < PROBES).toArrow() if n_asked > PROBES else asked.toArrow()
    if not probe.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    visits = calibrated_visits(tree, placed, (probe["vec_id"].to_numpy(), rows_of(probe["vector"].combine_chunks())), k, recall)
    sizes = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}  # one row per leaf of the tree

    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        out = []
        for near in rows_of(vectors) @ shared.value.centres.T:
            seen, held = [], 0
            for node in shared.value.best_first(near):
                if len(seen) >= visits and held > k:
                    break
                seen.append(node)
                held += sizes.get(node, 0)
            out.append(seen)
        return pa.array(out, pa.list_(pa.int32()))

    routed = materialize(asked.withColumn("leaves", route("vector"))).select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("parts")).join(
        routed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("query_parts")), "leaf"
    )
    blocks = materialize(blocks)
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    left = routed.join(blocks, "leaf").withColumn("query_part", own("query_parts")).withColumn("part", every("parts"))
    right = placed.join(blocks, "leaf").withColumn("part", own("parts")).withColumn("query_part", every("query_parts"))

    def meet(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        sides = [x for t in (queries, vectors) for x in (t["vec_id"].to_numpy(), rows_of(t["vector"].combine_chunks()))]
        return pa.Table.from_batches([best_pairs(*sides, k)])

    keys = ["leaf", "part", "query_part"]
    found = left.select(*keys, "vec_id", "vector").groupBy(keys).cogroup(right.select(*keys, "vec_id", "vector").groupBy(keys)).applyInArrow(meet, FOUND)
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")
