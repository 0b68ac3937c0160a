"""SentencePiece encoding and decoding in batches.

Distinct words of equal length advance together through a Viterbi search: at
every position all substrings that end there are looked up at once, by hash
among the sorted piece keys, and the best admissible piece is kept with a
pointer back.  For a unigram model the best path has the largest sum of scores.
A merge (BPE) model has one admissible path: each piece must be able to stand
beside the one before it, which holds if no merge across their border would
have come before the merges that made them.  Ids equal those of the model's own
encoder.

Defined cases: null text gives null, empty text no ids.  A character outside the
vocabulary becomes its UTF-8 bytes, and so does a literal U+2581, which the
models use for a space; decoding therefore returns every text exactly.  Time grows
with the length of a text, runs of spaces and text without any included.  Repeated
rows get the same ids, and an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kargo.llm.shingles import BASE, U64, UNBASE, mixed, text_blocks

SPACE = "▁"
UNKNOWN = 0x110000  # stands for a literal U+2581, which is no piece
BLOCK_BYTES = 1 << 22
KNOWN_WORDS = 1_000_000  # words remembered between texts before the memory is begun anew
DECODED_IDS = 1 << 20  # looked up at once
DECODED_ROWS = 512
LONG_WORD = 1000
NONE = 1 << 40


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prefix_sums(points: np.ndarray) -> np.ndarray:
    """Running polynomial sums over rows of code points."""
    powers = np.array([pow(BASE, i, 1 << 64) for i in range(points.shape[1])], U64)
    sums = np.zeros((points.shape[0], points.shape[1] + 1), U64)
    np.cumsum((points.astype(U64) + U64(1)) * powers, axis=1, out=sums[:, 1:])
    return sums


def code_points(words: list[str]) -> np.ndarray:
    """Words of equal length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


class Known:
    """Words already encoded in this process: sorted hashes, and where each word's ids begin in ``flat``."""

    def __init__(self):
        self.hashes = np.zeros(0, U64)
        self.flat, self.starts, self.sizes = np.zeros((3, 0), np.int32)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def add(self, hashes: np.ndarray, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        both = np.concatenate([self.hashes, hashes])
        order = np.argsort(both, kind="stable")
        self.hashes = both[order]
        self.starts = np.concatenate([self.starts, (starts + len(self.flat)).astype(np.int32)])[order]
        self.sizes = np.concatenate([self.sizes, sizes.astype(np.int32)])[order]
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])


class PieceModel:
    """A SentencePiece vocabulary as sorted tables; small and of fixed size, so it can be broadcast."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.piece = {model.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in self.piece):
            raise ValueError("pieces that span words are not supported")
        self.unknown = model.unk_id()
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.score = np.array([model.get_score(i) for i in ids])
        self.merges = all(self.score[i] == int(self.score[i]) for i in plain)
        self.longest = max(map(len, self.piece))
        self.text = [b""] * len(ids)
        for p, i in self.piece.items():
            self.text[i] = p.replace(SPACE, " ").encode()
        for value, i in self.byte.items():
            self.text[i] = bytes([value])
        self.text_bytes = np.frombuffer(b"".join(self.text), np.uint8)
        self.text_sizes = np.array([len(t) for t in self.text])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.apart = self._borders()
        self.known = Known()
        self._index_pieces()
        if self.merges:
            self._index_merges()

    def _borders(self) -> np.ndarray:
        """Pairs of bytes that stand side by side in no piece, so that words can be cut there; non-ASCII bytes count as one."""
        joined = np.zeros((129, 129), bool)
        joined[128, 128] = True
        for p in self.piece:
            codes = [32 if c == SPACE else min(ord(c), 128) for c in p]
            joined[codes[:-1], codes[1:]] = True
        of_byte = np.minimum(np.arange(256), 128)
        return ~joined[of_byte][:, of_byte]

    def _index_pieces(self) -> None:
        keys, ids = [], []
        for size in range(1, self.longest + 1):
            of_size = [p for p in self.piece if len(p) == size]
            if of_size:
                keys.append(mixed(prefix_sums(code_points(of_size))[:, -1]))
                ids += [self.piece[p] for p in of_size]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(ids)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(keys & U64((1 << 20) - 1)).astype(np.int64)] = True

    def _index_merges(self) -> None:
        """The last merge inside each piece, and the rank of every merge of two pieces."""
        ranks = np.unique(-self.score, return_inverse=True)[1]
        self.rank = np.full(len(self.score), -1)
        self.left, self.right = np.zeros((2, len(self.score)), np.int64)
        pairs = {}
        for p, i in self.piece.items():
            for cut in range(1, len(p)):
                a, b = self.piece.get(p[:cut]), self.piece.get(p[cut:])
                if a is not None and b is not None:
                    pairs[a << 20 | b] = ranks[i]
        self.pair_rank = {k: int(v) for k, v in pairs.items()}
        for p, i in self.piece.items():
            if len(p) > 1:
                self.rank[i] = ranks[i]
                done = self.merge(p, len(p) - 2)
                self.left[i], self.right[i] = done if len(done) == 2 else (i, i)
        self.whole = np.array([self.rank[i] < 0 or self.left[i] != i for i in range(len(self.rank))])
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pairs.tolist()])
        self.maybe_pair = np.zeros(1 << 22, bool)
        self.maybe_pair[pair_slots(self.pairs)] = True

    def merge(self, word: str, most: int | None = None) -> list[int]:
        """Merge a word's characters step by step, the best-ranked and leftmost pair first, ``most`` times.

        Pairs wait in a queue, and parts know their neighbours, so a step costs the same in words of any length.
        """
        parts = [self.piece.get(c, -1 - ord(c)) for c in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank_of = lambda a, b: self.pair_rank.get(a << 20 | b, NONE) if a >= 0 and b >= 0 else NONE
        queue = [(rank, k, a, b) for k, (a, b) in enumerate(zip(parts, parts[1:])) if (rank := rank_of(a, b)) < NONE]
        heapq.heapify(queue)
        while queue and (most is None or most > 0):
            _, k, a, b = heapq.heappop(queue)
            right = after[k]
            if parts[k] != a or right >= len(parts) or parts[right] != b:
                continue  # one of the two has been merged since
            parts[k], parts[right] = self.piece[self._name(a) + self._name(b)], None
            after[k] = after[right]
            if after[k] < len(parts):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < len(parts) and (rank := rank_of(parts[left], parts[after[left]])) < NONE:
                    heapq.heappush(queue, (rank, left, parts[left], parts[after[left]]))
            most = None if most is None else most - 1
        return [part for part in parts if part is not None]

    def _name(self, i: int) -> str:
        return self.text[i].decode().replace(" ", SPACE)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece id behind each substring hash, or -1."""
        out = np.full(len(hashes), -1)
        some = np.flatnonzero(self.maybe[(hashes & U64((1 << 20) - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
        hit = self.keys[at] == hashes[some]
        out[some[hit]] = self.ids[at[hit]]
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``b`` can follow piece ``a``: undo their merges, latest first, and look for an earlier one across the border."""
        good = self.whole[b] | (b < 0)
        live = np.flatnonzero(good & (a >= 0) & (b >= 0))
        a, b, limit = a[live], b[live], np.full(len(live), NONE)
        while len(live):
            key = a << 20 | b
            some = np.flatnonzero(self.maybe_pair[pair_slots(key)])
            at = np.minimum(np.searchsorted(self.pairs, key[some]), len(self.pairs) - 1)
            crossed = np.zeros(len(key), bool)
            crossed[some] = (self.pairs[at] == key[some]) & (self.pair_ranks[at] < limit[some])
            good[live[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~crossed & ((ra >= 0) | (rb >= 0))
            live, a, b, ra, rb = live[go], a[go], b[go], ra[go], rb[go]
            first = ra > rb
            limit = np.where(first, ra, rb + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return good

    def viterbi(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of equal length: flat ids (a character without a piece as -1 - character) and their number per word."""
        n, size = points.shape
        sums = prefix_sums(points).T.copy()
        best = np.zeros((size + 1, n))
        last, back = np.full((size + 1, n), -1), np.zeros((size + 1, n), np.int64)
        worst = self.score[self.ids].min() - 10
        shifts = np.array([pow(UNBASE, i, 1 << 64) for i in range(size)], U64)[:, None]
        for end in range(1, size + 1):
            first = max(0, end - self.longest)
            found = self.find(mixed((sums[end] - sums[first:end]) * shifts[first:end]).ravel())
            there = np.flatnonzero(found >= 0)
            there = np.concatenate([there[there < len(found) - n], np.arange(len(found) - n, len(found))])  # single characters always
            start, rows, piece = there // n + first, there % n, found[there]
            if self.merges:
                fits = self.compatible(last[start, rows], piece)
                start, rows, piece = start[fits], rows[fits], piece[fits]
            else:
                value = best[start, rows] + np.where(piece < 0, worst, self.score[piece])
                order = np.argsort(value, kind="stable")  # of several pieces for a word the last one written stays
                start, rows, piece = start[order], rows[order], piece[order]
                best[end, rows] = value[order]
            last[end, rows], back[end, rows] = piece, start
        picked = np.zeros((n, size), bool)
        ids = np.where(last[1:].T < 0, -1 - points.astype(np.int64), last[1:].T)
        at, rows = np.full(n, size), np.arange(n)
        while len(rows):
            picked[rows, at[rows] - 1] = True
            at[rows] = back[at[rows], rows]
            rows = rows[at[rows] > 0]
        return ids[picked], picked.sum(1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids of distinct words where each word's begin, and how many there are; spaces are the first characters only."""
        parts: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        by_size: dict[int, list[int]] = {}
        for k, word in enumerate(words):
            # Runs of spaces tie in rank, and a search would go through a very long word alone: merge these step by step.
            if self.merges and (word.startswith("  ") or len(word) > LONG_WORD):
                spaces = len(word) - len(word.lstrip(" "))
                parts[k] = np.array(self.merge(SPACE * spaces + word[spaces:].replace(SPACE, chr(0x10FFFF))), np.int64)
                parts[k][parts[k] == -1 - 0x10FFFF] = -1 - (ord(SPACE) if SPACE in word else 0x10FFFF)
            else:
                by_size.setdefault(len(word), []).append(k)
        flat, sizes = [], np.zeros(len(words), np.int64)
        order = []
        for group in by_size.values():
            points = code_points([words[k] for k in group])
            points = np.where(points == ord(SPACE), UNKNOWN, np.where(points == 32, ord(SPACE), points))
            ids, counts = self.viterbi(points)
            flat.append(ids)
            sizes[group] = counts
            order += group
        for k, ids in enumerate(parts):
            if len(ids):
                flat.append(ids)
                sizes[k] = len(ids)
                order.append(k)
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return (np.concatenate(flat) if flat else np.zeros(0, np.int64)), starts, sizes

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of a block with a space before each text; where words begin, and the end; the first word of each text.

        A word ends where no piece can go on, so spaces are the first characters of a word only.
        """
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        fresh = np.ones(len(data), bool)
        fresh[1:] = self.apart[data[:-1], data[1:]]
        fresh[offsets[:-1][filled]] = True
        starts = np.flatnonzero(fresh)
        return data, np.append(starts, len(data)), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of texts and the number of ids of each; null counts as empty."""
        done = [self._encode_block(*block) for block in text_blocks(texts, BLOCK_BYTES)]
        return tuple(np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int32), np.zeros(0, np.int64))

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data, edges, bounds = self.split(data, offsets)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        hashes, first, which = np.unique(run_hashes(data, edges), return_index=True, return_inverse=True)
        known = self.known if len(self.known.hashes) < KNOWN_WORDS else Known()
        fresh = np.flatnonzero(~known.has(hashes))
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(edges[first[fresh]].tolist(), edges[first[fresh] + 1].tolist())]
        known.add(hashes[fresh], *self.encode_words(words))
        self.known = known
        places = np.searchsorted(known.hashes, hashes)[which]
        ids, per_word = gathered(known.flat, known.starts[places], known.sizes[places])
        return self._with_bytes(ids, np.concatenate([[0], np.cumsum(per_word)])[bounds])

    def _with_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their bytes' pieces."""
        missing = np.flatnonzero(ids < 0)
        if not len(missing):
            return ids, np.diff(bounds)
        chars, which = np.unique(ids[missing], return_inverse=True)
        spelled = []
        for c in chars:
            raw = (SPACE if -1 - c == UNKNOWN else chr(-1 - c)).encode()
            spelled.append([self.byte[x] for x in raw] if self.byte else [self.unknown])
        sizes = np.ones(len(ids), np.int64)
        sizes[missing] = np.array([len(s) for s in spelled])[which]
        ends = np.cumsum(sizes)
        out = np.repeat(ids, sizes)
        extra, lengths = gathered(np.concatenate(spelled), np.cumsum([0, *map(len, spelled)])[:-1][which], sizes[missing])
        out[out < 0] = extra
        return out, np.diff(np.concatenate([[0], ends])[bounds])

    def decode(self, flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Texts of runs of ids, without the space that begins each; bytes that are no UTF-8 give U+FFFD."""
        parts = (flat[k : k + DECODED_IDS] for k in range(0, len(flat), DECODED_IDS))
        data = [gathered(self.text_bytes, self.text_starts[ids], self.text_sizes[ids])[0] for ids in parts]
        data = np.concatenate([np.zeros(0, np.uint8), *data])
        ends = np.concatenate([[0], np.cumsum(self.text_sizes[flat])])[np.concatenate([[0], np.cumsum(sizes)])]
        spaced = np.diff(ends) > 0
        spaced[spaced] = data[ends[:-1][spaced]] == 32
        data = np.delete(data, ends[:-1][spaced])
        ends = ends - np.concatenate([[0], np.cumsum(spaced)])
        found = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        try:
            return found.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.as_py().decode("utf-8", "replace") for x in found], pa.string())


def pair_slots(pairs: np.ndarray) -> np.ndarray:
    """Place of each pair of pieces in a table of 2**22 marks."""
    return ((pairs.view(U64) * U64(BASE)) >> U64(42)).view(np.int64)


def run_hashes(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each edge and the next."""
    sizes = np.diff(edges)
    powers = np.full(int(sizes.max()), BASE, U64)
    powers[0] = 1
    place = np.arange(len(data)) - np.repeat(edges[:-1], sizes)
    return mixed(np.add.reduceat((data.astype(U64) + U64(1)) * np.cumprod(powers, dtype=U64)[place], edges[:-1]))


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``flat[start : start + size]`` one after the other, and their sizes."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)], sizes


class Pieces:
    """Column functions that encode and decode with one model file."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.model = spark.sparkContext.broadcast(PieceModel(path or default_model()))

    def encode(self, text: Column) -> Column:
        shared = self.model

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            flat, sizes = shared.value.encode(texts)
            missing = np.append(texts.is_null().to_numpy(zero_copy_only=False), False)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32(), mask=missing)
            return pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))

        return ids(text)

    def decode(self, ids: Column) -> Column:
        shared = self.model

        @F.arrow_udf("string")
        def texts(rows: pa.Array) -> pa.Array:
            out = []
            for part in (rows.slice(at, DECODED_ROWS) for at in range(0, len(rows), DECODED_ROWS)):
                sizes = pc.list_value_length(part).fill_null(0).to_numpy()
                found = shared.value.decode(part.flatten().to_numpy(zero_copy_only=False), sizes)
                out.append(pc.if_else(part.is_valid(), found, None))
            return pa.concat_arrays(out) if out else pa.array([], pa.string())

        return texts(ids)
