"""Byte-level BPE encoding and decoding with numpy.

A text is split by the vocabulary's pattern and every piece is encoded by itself: starting from
its bytes, the adjacent pair with the lowest rank (the leftmost, if it is there twice) is merged
until no pair is in the vocabulary. All pieces of about the same length are merged together, as
rows of one matrix: each round finds every row's pair, merges it and closes the gap.

Texts repeat their words, so only pieces not met before in the task are merged.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from memberlens.llm.batches import append_columns, texts

# The split pattern published with the vocabulary, with white space as Unicode defines it.
SPACE = r"\p{White_Space}"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

_NONE = np.int32(2**31 - 1)  # rank of a pair that is not in the vocabulary
_CELLS = 1 << 20  # of one matrix
_LONG = 256  # bytes; longer pieces are merged one by one
# The pattern never matches across a space that a visible character follows.
_CUT = re.compile(r" (?=\S)")
_UNCUT = re.compile(r" (?:\s|\Z)")


class PairTable:
    """Rank of the merged token for each pair of tokens, in an open hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (a << 32 | b, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None
        ]
        keys, merged = np.array([p[0] for p in pairs], np.int64), np.array([p[1] for p in pairs], np.int32)
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, np.int32)
        self.probes = 0
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            self.probes += 1
            free = left[self.keys[slot[left]] < 0]
            self.keys[slot[free]] = keys[free]  # one of those that want a slot gets it
            placed = self.keys[slot[left]] == keys[left]
            self.ranks[slot[left[placed]]] = merged[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of the pairs of ``a`` and ``b``; a negative token pairs with nothing."""
        keys = (a.astype(np.int64) << 32 | b).ravel()
        keys[(b < 0).ravel()] = -2
        slot = self._slot(keys)
        held = self.keys[slot]
        ranks = np.where(held == keys, self.ranks[slot], _NONE)
        left = np.flatnonzero((held != keys) & (held >= 0) & (keys >= 0))
        for _ in range(self.probes - 1):
            if not len(left):
                break
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[left]]
            hit = held == keys[left]
            ranks[left[hit]] = self.ranks[slot[left[hit]]]
            left = left[~hit & (held >= 0)]
        return ranks.reshape(a.shape)


class BytePairCoder:
    """Encodes and decodes texts with a vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.pairs, self.split = ranks, PairTable(ranks), regex.compile(split)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def _merge_rows(self, pieces: Sequence[bytes]) -> list[np.ndarray]:
        """Merge pieces of similar length together; each row ends in -1s."""
        width = max(map(len, pieces))
        rows = np.full((len(pieces), width), -1, np.int32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        rows[np.arange(width) < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        out: list[np.ndarray] = [None] * len(pieces)
        at = np.arange(len(pieces))
        ranks = self.pairs(rows[:, :-1], rows[:, 1:])
        while len(at):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(at), np.int64)
            least = ranks[np.arange(len(at)), best] if ranks.shape[1] else np.full(len(at), _NONE)
            done = least == _NONE
            for i, row in zip(at[done].tolist(), rows[done]):
                out[i] = row[row >= 0]
            at, rows, ranks, best, least = (x[~done] for x in (at, rows, ranks, best, least))
            if not len(at):
                break
            line = np.arange(len(at))
            rows[line, best] = least
            # Close the gap: tokens after the merged pair, and their pairs' ranks, move one left.
            take = np.arange(rows.shape[1] - 1)
            take = take + (take > best[:, None])
            rows = np.take_along_axis(rows, take, axis=1)
            if rows.shape[1] == 1:
                ranks = ranks[:, :0]
                continue
            take = np.arange(ranks.shape[1] - 1)
            ranks = np.take_along_axis(ranks, take + (take >= best[:, None]), axis=1)
            after = best < ranks.shape[1]
            ranks[line[after], best[after]] = self.pairs(rows[line[after], best[after]], rows[line[after], best[after] + 1])
            before = best > 0
            ranks[line[before], best[before] - 1] = self.pairs(rows[line[before], best[before] - 1], rows[line[before], best[before]])
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Merge one piece. Of equal pairs it merges as many in a round, from the left, as come
        before one that makes a pair of a lower rank, which must then go first."""
        row = self.bytes[np.frombuffer(piece, np.uint8)]
        while len(row) > 1:
            ranks = self.pairs(row[:-1], row[1:])
            least = ranks.min()
            if least == _NONE:
                break
            found = np.flatnonzero(ranks == least)
            if row[found[0]] == row[found[0] + 1]:  # in a run of one token every other pair counts
                start = np.flatnonzero(np.diff(found, prepend=-2) > 1)
                found = found[(np.arange(len(found)) - np.repeat(start, np.diff([*start, len(found)]))) % 2 == 0]
            new = np.full(len(found), least, np.int32)
            follows = np.diff(found, prepend=-9) == 2
            left = np.where(follows, least, row[np.maximum(found - 1, 0)])
            left[found == 0] = -1
            right = np.where(found + 2 < len(row), row[np.minimum(found + 2, len(row) - 1)], -1)
            first = np.where(left < 0, _NONE, self.pairs(np.maximum(left, 0), new))
            sooner = np.flatnonzero(np.minimum(first, self.pairs(new, right)) < least)
            found = found[: sooner[0] + 1] if len(sooner) else found
            row = row.copy()
            row[found] = least
            row = np.delete(row, found + 1)
        return row

    def encode_pieces(self, pieces: Sequence[bytes]) -> list[np.ndarray]:
        """Token ids of each piece, in buckets of similar length."""
        out: list[np.ndarray] = [None] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = np.array([rank], np.int32)
            elif len(piece) > _LONG:
                out[i] = self._merge_long(piece)
            elif piece:
                rest.append(i)
            else:
                out[i] = np.zeros(0, np.int32)
        rest.sort(key=lambda i: len(pieces[i]))
        start = 0
        while start < len(rest):
            # At most twice the shortest piece's length, and a bounded matrix.
            least, end = len(pieces[rest[start]]), start + 1
            while end < len(rest) and len(pieces[rest[end]]) <= 2 * least and (end - start) * len(pieces[rest[end]]) < _CELLS:
                end += 1
            for i, ids in zip(rest[start:end], self._merge_rows([pieces[i] for i in rest[start:end]])):
                out[i] = ids
            start = end
        return out

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all the strings, each of which may hold several pieces, and their numbers."""
        found = [self.split.findall(word) for word in words]
        distinct = {p: i for i, p in enumerate({p for pieces in found for p in pieces})}
        ids = self.encode_pieces([p.encode() for p in distinct])
        codes = [distinct[p] for pieces in found for p in pieces]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        before = np.concatenate([[0], np.cumsum(sizes[codes])]) if codes else np.zeros(1, np.int64)
        ends = before[np.cumsum([len(pieces) for pieces in found], dtype=np.int64)]
        flat = np.concatenate([ids[c] for c in codes]) if codes else np.zeros(0, np.int32)
        return flat, np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def cut_text(text: str) -> list[str]:
    """Cut a text where no piece of the pattern can span: before spaces that start a word. Every
    part but the first is to be read with a space before it."""
    return _CUT.split(text) if _UNCUT.search(text) else text.split(" ")


class WordCache:
    """Token ids of texts by way of their words.

    ``encode`` maps strings to the ids of all of them in one array and each one's number of ids. It
    is asked for the start of each text and for words not seen yet. A word comes with a space before
    it. Starts afresh once ``room`` words are held.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], room: int = 400_000):
        self.encode, self.room = encode, room
        self._clear()

    def _clear(self) -> None:
        self.at: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, batch: Sequence[str]) -> list[np.ndarray]:
        if len(self.at) > self.room:
            self._clear()
        parts = [cut_text(t) for t in batch]
        first_ids, first_sizes = self.encode([p[0] for p in parts])
        firsts = np.split(first_ids, np.cumsum(first_sizes)[:-1]) if parts else []
        new = [w for w in {w for p in parts for w in p[1:]} if w not in self.at]
        if new:
            ids, sizes = self.encode([f" {w}" for w in new])
            self.at.update(zip(new, range(len(self.at), len(self.at) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
        out = []
        for first, words in zip(firsts, parts):
            codes = np.fromiter(map(self.at.__getitem__, words[1:]), np.int64, len(words) - 1)
            sizes = self.sizes[codes]
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[codes] - ends + sizes, sizes)
            out.append(np.concatenate([first, self.ids[places]]))
        return out


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file: per line a token in base64, a space and its rank."""
    lines = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r["value"].split() for r in lines)}


@lru_cache(2)
def shared_coder(shared) -> BytePairCoder:
    """The coder for a broadcast vocabulary, built once per worker."""
    return BytePairCoder(shared.value)


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array of ints; null and empty texts have none."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encode = WordCache(shared_coder(shared).encode_words)

        def compute(batch):
            return [_lists(encode([t or "" for t in texts(batch, text_col)]))]

        return compute

    return append_columns(df, text_col, f"`{ids_col}` array<int>", start)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays)))


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; a null or empty array gives no bytes. They are
    valid UTF-8 when the ids are those of a whole text."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    kept = [f for f in df.schema if f.name.lower() != out.lower()]
    schema = StructType([*kept, StructField(out, BinaryType())])

    def run(batches):
        coder = shared_coder(shared)
        for batch in batches:
            ids = batch.column(ids_col)
            found = [coder.decode(x.values.to_numpy()) if x.is_valid else b"" for x in ids]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found, pa.binary())], [*(f.name for f in kept), out])

    return df.mapInArrow(run, schema)
