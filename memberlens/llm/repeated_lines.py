"""Removal of lines that many documents share: navigation, licence notes, share buttons.

Documents are spread over buckets by a hash. Every bucket gets an index of its own lines: a
minimal perfect hash that numbers the distinct line hashes without storing them, and two arrays
at those numbers, a 16-bit fingerprint and the number of documents (over the whole corpus) that
have the line. A bucket's documents then look their lines up in these arrays. Lines are counted
and looked up as 64-bit hashes, never joined as text, and a line that a third of all documents
share adds one entry per bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.llm.batches import slices, utf8

_BUCKET, _INDEX = "_line_bucket", "_line_index"
_ROOM = 2  # slots per key at each level; more slots need fewer levels


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no white space at the ends, A-Z in lower case."""
    return line.strip().lower()


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    return keys ^ (keys >> np.uint64(29))


class LineIndex:
    """Minimal perfect hash of a set of 64-bit keys with a fingerprint and a count for each.

    Each level hashes the keys still left into a bit array. A key alone in its slot keeps it and
    its number is the rank of that bit; the others go on to the next level.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray):
        self.levels, self.fingerprints, self.counts = levels, fingerprints, counts
        self.ranks, before = [], 0
        for taken in levels:
            self.ranks.append(before + np.cumsum(taken, dtype=np.int64) - 1)
            before += int(taken.sum())

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> LineIndex:
        """``keys`` are distinct."""
        levels, left = [], keys
        while len(left):
            slot = _mix(left, len(levels)) % np.uint64(_ROOM * len(left))
            levels.append(np.bincount(slot.astype(np.int64), minlength=_ROOM * len(left)) == 1)
            left = left[~levels[-1][slot]]
        index = cls(levels, np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.int64))
        at = index._numbers(keys)
        index.fingerprints[at] = keys.astype(np.uint16)
        index.counts[at] = counts
        return index

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (taken, ranks) in enumerate(zip(self.levels, self.ranks)):
            slot = _mix(keys[left], level) % np.uint64(len(taken))
            hit = taken[slot]
            numbers[left[hit]] = ranks[slot[hit]]
            left = left[~hit]
        return numbers

    def count(self, keys: np.ndarray) -> np.ndarray:
        """The counts of ``keys``; 0 for a key whose fingerprint shows that it isn't indexed."""
        if not len(self.counts):
            return np.zeros(len(keys), np.int64)
        at = self._numbers(keys)
        return np.where((at >= 0) & (self.fingerprints[at] == keys.astype(np.uint16)), self.counts[at], 0)

    def pack(self) -> bytes:
        sizes = np.array([len(self.counts), *map(len, self.levels)], np.int64)
        bits = [np.packbits(t).tobytes() for t in self.levels]
        return b"".join([np.int64(len(sizes)).tobytes(), sizes.tobytes(), self.fingerprints.tobytes(), self.counts.tobytes(), *bits])

    @classmethod
    def unpack(cls, data: bytes) -> LineIndex:
        n = int(np.frombuffer(data, np.int64, 1)[0])
        keys, *slots = np.frombuffer(data, np.int64, n, 8).tolist()
        at = 8 + 8 * n
        fingerprints = np.frombuffer(data, np.uint16, keys, at)
        counts = np.frombuffer(data, np.int64, keys, at + 2 * keys)
        at, levels = at + 10 * keys, []
        for size in slots:
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        return cls(levels, fingerprints, counts)


def _hashes(lines: list[bytes], min_chars: int) -> np.ndarray:
    """Hash of each line's key, 0 for keys too short to count as repeated."""
    keys = [line_key(x) for x in lines]
    return np.array([xxhash.xxh64_intdigest(k) if len(k) >= 4 * min_chars or len(k.decode()) >= min_chars else 0 for k in keys], np.uint64)


def drop_repeated_lines(
    docs: DataFrame, text_col: str = "text", min_docs: int = 10, min_chars: int = 1, buckets: int | None = None
) -> DataFrame:
    """Remove every line whose key is found in ``min_docs`` documents or more.

    Returns all columns of ``docs``, with ``text_col`` holding the lines left, joined by a line
    feed, and two more: ``n_lines`` before removal and ``n_dropped``. A null or empty text is one
    empty line and comes back empty. A line repeated inside one document counts once; repeated
    rows are documents of their own. Keys under ``min_chars`` code points are never removed.

    ``buckets`` (default: ``spark.sql.shuffle.partitions``) sets how many parts the documents are
    spread over; the index of one part must fit in a Python worker.
    """
    spark = docs.sparkSession
    parts = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.col(text_col)
    # A random-looking but repeatable spread: copies of a text are told apart by the other columns.
    plain = [F.col(f"`{f.name}`") for f in docs.schema if f.dataType.simpleString() in ("bigint", "int", "string")]
    placed = docs.withColumn(_BUCKET, F.pmod(F.xxhash64(*plain), F.lit(parts)).cast("int"))

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                own = [np.unique(_hashes(t.split(b"\n"), min_chars)) for t in utf8(part, "text")]
                bucket = np.repeat(part.column("bucket").to_numpy(), [len(x) for x in own])
                yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(np.concatenate(own).view(np.int64))], ["bucket", "line"])

    lines = placed.select(F.col(_BUCKET).alias("bucket"), text.alias("text")).mapInArrow(count, "bucket int, line long").where("line != 0")
    by_bucket = lines.groupBy("line", "bucket").agg(F.count(F.lit(1)).alias("n"))
    totals = by_bucket.groupBy("line").agg(F.sum("n").alias("docs"), F.collect_list("bucket").alias("buckets"))

    def build(key, table):
        index = LineIndex.build(table["line"].to_numpy().view(np.uint64), table["docs"].to_numpy())
        return pa.table({_BUCKET: pa.array([key[0].as_py()], pa.int32()), _INDEX: pa.array([index.pack()], pa.binary())})

    indexes = totals.select(F.explode("buckets").alias("bucket"), "line", "docs").groupBy("bucket").applyInArrow(build, f"{_BUCKET} int, {_INDEX} binary")

    out = StructType([f for f in docs.schema if f.name.lower() not in ("n_lines", "n_dropped")])
    names = [f.name for f in out]
    result = StructType([*out, *StructType.fromDDL("n_lines long, n_dropped long")])

    def clean(batches):
        index = bucket = None
        for batch in batches:
            for part in slices(batch, text_col):
                kept, n_lines, n_dropped, rows = [], [], [], []
                own, stored = part.column(_BUCKET).to_pylist(), part.column(_INDEX)
                for row, body in enumerate(utf8(part, text_col)):
                    if stored[row].is_valid:
                        index, bucket = LineIndex.unpack(stored[row].as_py()), own[row]
                        continue
                    found = body.split(b"\n")
                    drop = np.zeros(len(found), bool)
                    if bucket == own[row]:
                        hashes = _hashes(found, min_chars)
                        drop = (hashes != 0) & (index.count(hashes) >= min_docs)
                    rows.append(row)
                    n_lines.append(len(found))
                    n_dropped.append(int(drop.sum()))
                    kept.append(b"\n".join([x for x, d in zip(found, drop) if not d]) if n_dropped[-1] else body)
                if rows:
                    left = part.take(pa.array(rows))
                    columns = [pa.array(kept, pa.binary()).cast(pa.string()) if n == text_col else left.column(n) for n in names]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], [*names, "n_lines", "n_dropped"])

    together = placed.unionByName(indexes, allowMissingColumns=True)
    ordered = together.repartitionById(parts, F.col(_BUCKET)).sortWithinPartitions(_BUCKET, F.col(_INDEX).isNull())
    return ordered.mapInArrow(clean, result)
