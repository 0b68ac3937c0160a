"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Components become integers, so that all distances are exact.  Vectors are cut into
equal parts, each with a codebook of its own, and the codebooks are moved to the
means of their parts in a few rounds.  A task returns one sum per entry, however
many vectors it holds.

The nearest entry is found with a GNAT, a tree over the entries: a node has a few
split points, every other entry belongs to the nearest of them, and the node knows
between which distances from each split point the entries of each child lie.  With
the distance to the best entry so far, that rules out whole children.  Only those
that are farther for certain are left out, rounding included, so that entries at
equal distance are compared as integers and the smaller number wins.

Defined cases: vectors that are null, or hold null or non-finite numbers, take no
part, nor do those whose length differs from the most frequent one that can be cut
into equal parts (the shorter one on a tie); components beyond 2 ** 19 count as
that; with fewer vectors than entries the codebooks are as small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kargo.session import materialize

SCALE, LARGEST, SPLITS, SLACK = 256, 1 << 19, 6, 1e-12


def squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every other one."""
    return ((points[:, None] - others[None]) ** 2).sum(2)


@dataclass
class Gnat:
    """A node of the tree: split points by entry number, and for each the entries nearest to it."""

    points: np.ndarray
    numbers: np.ndarray
    children: list[Gnat | None]
    least: np.ndarray  # least distance from split i to the entries of split j
    most: np.ndarray

    @classmethod
    def build(cls, entries: np.ndarray, numbers: np.ndarray | None = None) -> Gnat:
        numbers = np.arange(len(entries)) if numbers is None else numbers
        inside = entries[numbers]
        chosen, gap = [0], squares(inside, inside[:1])[:, 0]
        while len(chosen) < min(SPLITS, len(numbers)):  # the entry farthest from all split points so far
            gap[chosen] = -1
            chosen.append(int(np.argmax(gap)))
            gap = np.minimum(gap, squares(inside, inside[chosen[-1:]])[:, 0])
        chosen = np.sort(chosen)
        away = squares(inside[chosen], inside)
        owner = np.argmin(away, axis=0)
        owner[chosen] = np.arange(len(chosen))
        held = [np.flatnonzero(owner == i) for i in range(len(chosen))]
        below = [np.setdiff1d(rows, chosen) for rows in held]
        far = np.sqrt(away.astype(float))
        return cls(
            inside[chosen], numbers[chosen],
            [cls.build(entries, numbers[rows]) if len(rows) else None for rows in below],
            np.array([far[:, rows].min(1) for rows in held]).T, np.array([far[:, rows].max(1) for rows in held]).T,
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each point."""
        found = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), np.iinfo(np.int64).max)
        if len(points):
            self._visit(points, np.arange(len(points)), *found)
        return found

    def _visit(self, points: np.ndarray, rows: np.ndarray, number: np.ndarray, square: np.ndarray) -> None:
        away = squares(points[rows], self.points)
        own = np.argmin(away, axis=1)
        least, name = away[np.arange(len(rows)), own], self.numbers[own]
        better = (least < square[rows]) | ((least == square[rows]) & (name < number[rows]))
        number[rows[better]], square[rows[better]] = name[better], least[better]
        far = np.sqrt(away.astype(float))
        for nearest_first in (True, False):
            for j, child in enumerate(self.children):
                there = np.flatnonzero((own == j) == nearest_first)
                if child is None or not len(there):
                    continue
                radius = np.sqrt(square[rows[there]].astype(float))[:, None]
                slack = SLACK * (far[there] + radius + self.most[:, j])
                outside = (far[there] - radius > self.most[:, j] + slack) | (far[there] + radius < self.least[:, j] - slack)
                there = there[~outside.any(1)]
                if len(there):
                    child._visit(points, rows[there], number, square)


def matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def assigned(vectors: pa.Array, trees: list[Gnat]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the vectors (part, vector, component), and number and squared distance of their entries."""
    parts = matrix(vectors).reshape(len(vectors), len(trees), -1).transpose(1, 0, 2)
    found = [tree.nearest(part) for tree, part in zip(trees, parts)]
    return parts, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, component) with each entry moved to the mean of its parts, rounded down."""
    trees = vectors.sparkSession.sparkContext.broadcast([Gnat.build(book) for book in books])
    shape = books.shape

    def sums(batches):
        total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            parts, numbers, _ = assigned(batch.column(0), trees.value)
            for part, (rows, number) in enumerate(zip(parts, numbers)):
                np.add.at(total[part], number, rows)
                count[part] += np.bincount(number, minlength=shape[1])
        place = np.flatnonzero(np.repeat(count.ravel(), shape[2]))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place]), pa.array(np.repeat(count.ravel(), shape[2])[place])], ["place", "total", "n"])

    # One row per number in the codebooks.
    found = vectors.select("vector").mapInArrow(sums, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    out = books.copy().ravel()
    out[found["place"].to_numpy()] = found["total"].to_numpy() // found["n"].to_numpy()
    return out.reshape(shape)


def whole_vectors(table: DataFrame, vector: str, parts: int) -> DataFrame:
    """(``row``, ``vector``) with integer components, for the rows that take part."""
    rows = table.select(F.struct("*").alias("row"), F.col(vector).alias("vector")).where("vector IS NOT NULL")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double")))
    integers = F.transform("vector", lambda x: F.floor(limited(x) * SCALE).cast("int"))
    kept = materialize(rows.where(finite).where((F.size("vector") > 0) & (F.size("vector") % parts == 0)).select("row", integers.alias("vector")))
    most = kept.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return kept.where(F.size("vector") == (most["size"] if most else 0))


def encode_vectors(table: DataFrame, key: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(``row``, ``codes``, ``error``) for every vector, and the codebooks (part, entry, component).

    The codebooks start as the parts of the vectors with the smallest keys.  ``row``
    holds the columns of ``table``, ``codes`` an entry number per part, and ``error``
    the squared distance between the integer vector and what its codes stand for.
    """
    vectors = whole_vectors(table, vector, parts)
    first = vectors.orderBy(F.col(f"row.{key}").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()
    if not first.num_rows:
        return vectors.select("row", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    books = matrix(first["vector"].combine_chunks()).reshape(first.num_rows, parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = moved(vectors, books)
    trees = table.sparkSession.sparkContext.broadcast([Gnat.build(book) for book in books])

    @F.arrow_udf("codes array<int>, error long")
    def encode(batch: pa.Array) -> pa.Array:
        _, numbers, square = assigned(batch, trees.value)
        offsets = pa.array(np.arange(len(batch) + 1) * parts, pa.int32())
        codes = pa.ListArray.from_arrays(offsets, pa.array(numbers.T.ravel(), pa.int32()))
        return pa.StructArray.from_arrays([codes, pa.array(square.sum(0), pa.int64())], ["codes", "error"])

    return vectors.select("row", encode("vector").alias("code")).select("row", "code.codes", "code.error"), books
