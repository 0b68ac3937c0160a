"""Code length of texts under a context-tree weighting model of bytes.

A text is a row of bytes, closed by an end byte, so the probabilities of all
texts sum to one.  A byte is eight binary decisions.  Each decision has a tree of
contexts: the up to ``DEPTH`` bytes before it, those of earlier words included; end
bytes stand before the beginning of a text.  Every node holds a Krichevsky-Trofimov estimate, and the weighting mixes
the estimates of all depths by how well each has coded the corpus.  A context
that training never met leaves its share to the longest one that it did meet.

The tree is a table that grows with the corpus.  Texts are cut into pieces, a word
with the white space after it, or ``PIECE`` bytes of a longer one.  A piece carries
the ``DEPTH`` bytes before it, all that its score depends on, so each distinct piece
is scored once for the whole corpus.

Tasks weigh the tree from its leaves up to contexts of three bytes, a group of
contexts that end in the same three bytes at a time.  What remains above, at most
2**16 contexts of two bytes, is joined on the driver and handed back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kargo.llm.shingles import IS_SPACE, U64, slice_hashes, text_blocks
from kargo.session import materialize

DEPTH = 7
PIECE = 24
END = 0xFF  # does not occur in UTF-8
CLOSES = IS_SPACE.copy()
CLOSES[END] = True
# Entries that make up at least one in this many of all uses are few enough to broadcast.
FREQUENT = 1 << 22


def text_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's bytes with end bytes; start and end of each piece, its context included; where each text's pieces begin."""
    data = np.insert(data, np.repeat(offsets, DEPTH), END)
    begins = offsets + DEPTH * np.arange(1, len(offsets) + 1)
    closes = np.flatnonzero(CLOSES[data])
    # Of the end bytes between two texts the first ends a text, and the others are only context.
    ends_text = np.zeros(len(data), bool)
    ends_text[begins[1:] - DEPTH] = True
    scored = (data[closes[1:]] != END) | ends_text[closes[1:]]
    counts = np.where(scored, -(-np.diff(closes) // PIECE), 0)
    word = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = closes[word] + 1 + nth * PIECE
    return data, first - DEPTH, np.minimum(first + PIECE, closes[word + 1] + 1), np.searchsorted(first, begins)


def piece_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every piece of a block, and where each text's pieces begin and end."""
    data, starts, ends, bounds = text_pieces(data, offsets)
    return slice_hashes(data, starts, ends).view(np.int64), bounds


def piece_counts(docs: DataFrame) -> DataFrame:
    """Distinct pieces of ``text``: ``piece`` (hash), ``bytes``, ``uses`` in all rows and ``n`` in those not ``held_out``."""

    def count(batches):
        for batch in batches:
            learned, at = ~batch.column(1).to_numpy(zero_copy_only=False).astype(bool), 0
            for block in text_blocks(batch.column(0)):
                data, starts, ends, bounds = text_pieces(*block)
                hashes, first, of = np.unique(slice_hashes(data, starts, ends).view(np.int64), return_index=True, return_inverse=True)
                size = len(bounds) - 1
                n = np.bincount(of, np.repeat(learned[at : at + size], np.diff(bounds)), len(hashes))
                at += size
                starts, lengths = starts[first], (ends - starts)[first]
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                held = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
                texts = pa.Array.from_buffers(pa.binary(), len(hashes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(held)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), texts, pa.array(np.bincount(of, minlength=len(hashes))), pa.array(n.astype(np.int64))], ["piece", "bytes", "uses", "n"]
                )

    rows = docs.select("text", "held_out").mapInArrow(count, "piece long, bytes binary, uses long, n long")
    return rows.groupBy("piece", "bytes").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n"))


def grams(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte that pieces add, with its context, as one number; and the piece of each.

    The nearest byte of the context comes first, the byte itself last.
    """
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    added = np.diff(offsets) - DEPTH
    of = np.repeat(np.arange(len(added)), added)
    place = np.arange(len(of)) + DEPTH * (of + 1)
    code = data[place].astype(U64)
    for back in range(1, DEPTH + 1):
        code |= data[place - back].astype(U64) << U64(64 - 8 * back)
    return code, of


def gram_counts(pieces: DataFrame) -> DataFrame:
    """Distinct ``gram`` of all pieces: ``uses`` by pieces, and times ``n`` that training texts hold it."""

    def count(batches):
        for batch in batches:
            if batch.num_rows:
                codes, of = grams(batch.column(0))
                found, at = np.unique(codes, return_inverse=True)
                n = np.bincount(at, batch.column(1).to_numpy()[of]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(at)), pa.array(n)], ["gram", "uses", "n"])

    rows = pieces.select("bytes", "n").mapInArrow(count, "gram long, uses long, n long")
    return rows.groupBy("gram").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for x of at least 1/2: Stirling's series after seven steps up."""
    steps = np.prod([x + k for k in range(7)], axis=0)
    y = x + 7
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(steps)


def suffix_bits(depth: int) -> np.uint64:
    """Bits of a node's number that tell the nearest ``depth`` bytes and the decision."""
    return U64((1 << 64) - (1 << (64 - 8 * depth)) | 0xFF)


def climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, deepest: int, top: int):
    """Weigh the nodes of depths ``deepest`` to ``top``; returns these levels, and sums for the nodes above them."""
    levels = []
    for depth in range(deepest, top - 1, -1):
        estimate = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)
        if depth == DEPTH:
            share, weight = np.ones(len(nodes)), estimate
        else:
            share = 1 / (1 + np.exp(np.clip(below - estimate, -700, 700)))
            weight = np.logaddexp(estimate, below) - math.log(2)
        above, parent = np.unique(nodes & suffix_bits(max(0, depth - 1)), return_inverse=True)
        levels.append((np.where(zeros + ones > 0, share, 0), (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0, parent))
        nodes, (zeros, ones, below) = above, (np.bincount(parent, x, len(above)) for x in (zeros, ones, weight))
    return levels, nodes, zeros, ones, below


def descend(levels: list, mixed: np.ndarray, left: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Carry the mixture down: probability of a 1 so far, weight left for longer contexts, estimate of the last one met."""
    for share, here, met, parent in reversed(levels):
        mixed, left, last = mixed[parent], left[parent], last[parent]
        mixed, left, last = mixed + left * share * here, left * (1 - share), np.where(met, here, last)
    return mixed, left, last


def decisions(codes: np.ndarray, n: np.ndarray):
    """Nodes of full contexts with their counts; and for each gram its eight nodes and bits."""
    byte = (codes & U64(0xFF)) | U64(0x100)
    down = np.arange(8, 0, -1).astype(U64)
    bits = ((byte[:, None] >> (down - U64(1))) & U64(1)).astype(bool)
    nodes, of = np.unique((codes & ~U64(0xFF))[:, None] | (byte[:, None] >> down), return_inverse=True)
    of, n = of.reshape(bits.shape), np.repeat(n.astype(float), 8)
    return nodes, np.bincount(of.ravel(), n * ~bits.ravel(), len(nodes)), np.bincount(of.ravel(), n * bits.ravel(), len(nodes)), of, bits


def whole_groups(batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of sorted batches, cut only between contexts that differ in their nearest three bytes."""
    held = []
    for batch in batches:
        if batch.num_rows:
            gram, *others = (c.to_numpy() for c in batch.columns)
            gram = gram.view(U64)
            near = gram >> U64(40)
            last = int(np.searchsorted(near, near[-1]))
            if last or (held and near[0] != held[-1][0][0] >> U64(40)):
                yield from joined([*held, (gram[:last], *(c[:last] for c in others))])
                held = []
            held.append((gram[last:], *(c[last:] for c in others)))
    yield from joined(held)


def joined(parts: list[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    if parts:
        yield tuple(np.concatenate(c) for c in zip(*parts))


def gram_scores(counts: DataFrame) -> DataFrame:
    """log10 probability of each gram's byte after its context: ``gram``, ``uses``, ``value``."""
    near = F.shiftrightunsigned("gram", 40)
    groups = counts.select("gram", "uses", "n").repartition(near).sortWithinPartitions(near)

    def weigh(batches):
        for codes, _, n in whole_groups(batches):
            nodes, zeros, ones, *_ = decisions(codes, n)
            _, nodes, *sums = climb(nodes, zeros, ones, np.zeros(len(nodes)), DEPTH, 3)
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), *map(pa.array, sums)], ["node", "zeros", "ones", "below"])

    parts = groups.mapInArrow(weigh, "node long, zeros double, ones double, below double").groupBy("node")
    upper = parts.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow()
    nodes, *sums = (c.to_numpy() for c in upper.columns)
    order = np.argsort(nodes.view(U64))
    nodes = nodes.view(U64)[order]
    levels, roots, *_ = climb(nodes, *(c[order] for c in sums), 2, 0)
    shared = counts.sparkSession.sparkContext.broadcast(
        (nodes, descend(levels, np.zeros(len(roots)), np.ones(len(roots)), np.full(len(roots), 0.5)))
    )

    def score(batches):
        known, above = shared.value
        for codes, uses, n in whole_groups(batches):
            nodes, zeros, ones, of, bits = decisions(codes, n)
            levels, nodes, *_ = climb(nodes, zeros, ones, np.zeros(len(nodes)), DEPTH, 3)
            at = np.searchsorted(known, nodes)
            mixed, left, last = descend(levels, *(c[at] for c in above))
            one = (mixed + left * last)[of]
            value = np.log10(np.where(bits, one, 1 - one)).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(uses), pa.array(value)], ["gram", "uses", "value"])

    return groups.mapInArrow(score, "gram long, uses long, value double")


def piece_scores(docs: DataFrame) -> DataFrame:
    """log10 probability of every distinct piece of ``text``, learned from rows not ``held_out``: ``piece``, ``uses``, ``value``."""
    pieces = materialize(piece_counts(docs))
    scores = materialize(gram_scores(materialize(gram_counts(pieces))))
    often = F.col("uses") * FREQUENT >= F.lit(scores.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0])

    def spell(batches):
        for batch in batches:
            if batch.num_rows:
                codes, of = grams(batch.column(2))
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(of)) for c in batch.columns[:2]), pa.array(codes.view(np.int64))], ["piece", "used", "gram"])

    spelled = pieces.select("piece", "uses", "bytes").mapInArrow(spell, "piece long, used long, gram long")
    common = F.broadcast(scores.where(often).select("gram", "value"))
    rare = spelled.join(common, "gram", "left_anti").join(scores.where(~often).select("gram", "value"), "gram")
    return spelled.join(common, "gram").unionByName(rare).groupBy("piece").agg(F.max("used").alias("uses"), F.sum("value").alias("value"))
