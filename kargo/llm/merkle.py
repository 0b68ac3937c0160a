"""Merkle manifest of a table: one digest stands for all rows, and a short proof ties each row to it.

The rows of a group (a language, say) are the leaves of a tree, in the order of
their keys.  Every run of eight nodes becomes the digest of their digests, until
one node is left; the groups' last nodes are joined in the same way to the root.
A received row is genuine if its digest, folded with the nodes beside its way up,
gives the root.

Proofs are made by partitions of up to ``WIDTH ** page_levels`` neighbouring leaves of a group.  A
partition derives every node above its own leaves.  What else its proofs need is
the union of the nodes beside the way from there to the root; the partition lists
them, fetches them once and puts the proof of each of its rows together itself.

Defined cases: a null key comes first in its group, the null group before all
others; rows with equal keys go by their digests, so equal rows get neighbouring
places; a table without rows gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kargo.operators.windows import ranked_rows
from kargo.session import materialize

WIDTH = 8
TOP = 1 << 62  # the tree whose leaves are the last nodes of the groups' trees
NODE = "tree long, level long, place long, n long, digest string"


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length, so that no two rows read the same."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[part(v.cast("string")) for v in values]), 256)


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def parents(nodes: list[str]) -> list[str]:
    return [joined(*nodes[i : i + WIDTH]) for i in range(0, len(nodes), WIDTH)]


def beside(place: int, n: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the nodes beside the way from ``place``, one of ``n``, to the last node."""
    level = 0
    while n > 1:
        run = place - place % WIDTH
        yield from ((level, other) for other in range(run, min(run + WIDTH, n)) if other != place)
        place, n, level = place // WIDTH, -(-n // WIDTH), level + 1


def folded_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Nodes of all levels that have several, and the last node of every tree."""
    levels, last = [], []
    while True:
        nodes = materialize(nodes)
        last.append(nodes.where("n = 1"))
        several = nodes.where("n > 1")
        if several.isEmpty():
            return levels, reduce(DataFrame.unionByName, last)
        levels.append(several)
        run = F.sort_array(F.collect_list(F.struct("place", "digest")))
        above = several.groupBy("tree", "level", "n", F.floor(F.col("place") / WIDTH).alias("above")).agg(run.alias("run"))
        nodes = above.select(
            "tree", (F.col("level") + 1).alias("level"), F.col("above").alias("place"), F.ceil(F.col("n") / WIDTH).alias("n"),
            F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
        )


def page_top(key: tuple, leaves: pa.Table, page_levels: int) -> pa.Table:
    """The node above a page of leaves, as a leaf of the tree of pages."""
    tree, page = (k.as_py() for k in key)
    n, nodes = leaves["n"][0].as_py(), leaves.sort_by("place")["leaf"].to_pylist()
    for _ in range(page_levels):
        if n > 1:
            nodes, n = parents(nodes), -(-n // WIDTH)
    return pa.table({"tree": [tree], "level": [0], "place": [page], "n": [n], "digest": nodes})


def missing_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each page must fetch: those beside its way up, in its own tree and in that of the groups."""
    for batch in batches:
        found = [
            (tree, page, of, level, place)
            for tree, page, pages, trees in zip(*(c.to_pylist() for c in batch.columns))
            for of, way in ((tree, beside(page, pages)), (TOP, beside(tree, trees)))
            for level, place in way
        ]
        columns = zip(*found) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["tree", "page", "of", "level", "place"])


def way_up(place: int, n: int, digests: dict[tuple[int, int], str]) -> list[tuple[str, str]]:
    """Digests before and after the way from ``place`` to the last node, level by level."""
    levels: dict[int, tuple[list[str], list[str]]] = {}
    for level, other in beside(place, n):
        sides = levels.setdefault(level, ([], []))
        sides[other > place // WIDTH**level].append(digests[level, other])
    height = 0
    while n > 1:
        n, height = -(-n // WIDTH), height + 1
    return [tuple(map("".join, levels.get(level, ([], [])))) for level in range(height)]


def fold(digest: str, way: list[tuple[str, str]]) -> str:
    for before, after in way:
        digest = joined(before, digest, after)
    return digest


def page_proofs(leaves: pa.Table, fetched: pa.Table, page_levels: int) -> pa.Table:
    """Proof and check of every row of one page; ``fetched`` holds the nodes that the page lacks."""
    leaves = leaves.sort_by("place")
    first = {name: leaves[name][0].as_py() for name in ("tree", "page", "n", "trees")}
    outer: dict[bool, dict[tuple[int, int], str]] = {False: {}, True: {}}
    for of, level, place, digest in zip(*(fetched[c].to_pylist() for c in ("of", "level", "place", "digest"))):
        outer[of == TOP][level, place] = digest
    in_group = way_up(first["page"], -(-first["n"] // WIDTH**page_levels), outer[False])
    in_top = way_up(first["tree"], first["trees"], outer[True])
    nodes, n = leaves["leaf"].to_pylist(), first["n"]
    levels = [nodes]
    while n > 1 and len(levels) <= page_levels:
        levels.append(parents(levels[-1]))
        n = -(-n // WIDTH)
    subroot = fold(levels[-1][0], in_group)
    root = fold(subroot, in_top)
    common, roots = "".join(b + a for b, a in in_group + in_top), {levels[-1][0]: root}
    proofs, found = [], []
    for i, digest in enumerate(leaves["received"].to_pylist()):
        proof = []
        for level in levels[:-1]:
            run = i - i % WIDTH
            before, after = "".join(level[run:i]), "".join(level[i + 1 : run + WIDTH])
            proof.append(before + after)
            digest, i = joined(before, digest, after), i // WIDTH
        if digest not in roots:
            roots[digest] = fold(digest, in_group + in_top)
        proofs.append(joined(*proof, common))
        found.append(roots[digest])
    size = len(nodes)
    return pa.table({
        "key": leaves["key"], "leaf": nodes, "subroot": [subroot] * size, "root": [root] * size,
        "proof_sha256": proofs, "folded_root": found, "verified": [f == root for f in found],
    })


def verify_rows(rows: DataFrame, key: str, group: str, digest: Column, received: Column, page_levels: int = 4) -> DataFrame:
    """Prove every row and check the copy of it that was received.

    ``digest`` is the row's own digest, ``received`` that of the copy.  Returns
    ``key``, ``leaf``, ``subroot`` (the last node of the row's group), ``root``,
    ``proof_sha256`` (of all nodes of the proof, from the leaf up), ``folded_root``
    (what the copy and the proof give) and ``verified``.
    """
    page = WIDTH**page_levels
    leaves = materialize(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), digest.alias("leaf"), received.alias("received")))
    ranked = ranked_rows(leaves, ["group"], ["key", "leaf", "received"], "place", size="n")
    groups = materialize(ranked_rows(leaves.select("group").distinct(), [], ["group"], "tree", size="trees"))
    numbered = ranked.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    numbered = materialize(numbered.select("key", "leaf", "received", "tree", "trees", "place", "n", F.floor(F.col("place") / page).alias("page")))

    pages = numbered.select("tree", "page", "place", "n", "leaf").groupBy("tree", "page").applyInArrow(lambda key, leaves: page_top(key, leaves, page_levels), NODE)
    inner, subroots = folded_levels(pages)
    tops = subroots.join(groups, "tree").select(
        F.lit(TOP).alias("tree"), F.lit(0).cast("long").alias("level"), F.col("tree").alias("place"), F.col("trees").alias("n"), "digest"
    )
    outer, _ = folded_levels(tops)

    listed = numbered.where(F.col("place") % page == 0).select("tree", "page", F.ceil(F.col("n") / page).alias("pages"), "trees")
    wanted = listed.mapInArrow(missing_nodes, "tree long, page long, of long, level long, place long")
    no_node = leaves.sparkSession.createDataFrame([], NODE)
    nodes = reduce(DataFrame.unionByName, inner + outer, no_node).select(F.col("tree").alias("of"), "level", "place", "digest")
    fetched = wanted.join(nodes, ["of", "level", "place"])

    kind = leaves.schema["key"].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    both = numbered.groupBy("tree", "page").cogroup(fetched.groupBy("tree", "page"))
    proven = both.applyInArrow(lambda leaves, fetched: page_proofs(leaves, fetched, page_levels), schema)
    return proven.withColumnRenamed("key", key)
