"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints at most ``2r`` bits apart always share a variant that is at most ``r`` bits from
each. So every fingerprint emits all its variants within ``r`` bits, and those that share a
variant are linked. For 4 bits that makes 2,081 variants per fingerprint. They are shuffled by
their leading bits only: a fingerprint is sent once to every prefix that some of its variants
have, and the variants of a prefix are written out where they are compared. That moves tens of
rows per fingerprint instead of thousands.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.batches import append_columns, utf8
from memberlens.llm.components import add_group_minimum, connected_components
from memberlens.session import checkpoint_dir

BITS = 64
# Variants compared at once by one task; a prefix with more is split by further bits.
_VARIANTS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's shingles: a bit is set if more than half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate([[0], ends[: len(last) - 1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 4, out: str = "fingerprint") -> DataFrame:
    """Add each whole text's 64-bit SimHash as a long (the same bits, signed).

    Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer words
    than a shingle has one shingle, all of it; one without words, or null, has fingerprint 0.
    """

    def start():
        def compute(batch):
            found = [fingerprint(t, shingle_words) for t in utf8(batch, text_col)]
            return [pa.array(np.array(found, np.uint64).view(np.int64))]

        return compute

    return append_columns(docs, text_col, f"`{out}` long", start)


def _masks(bits: int, flips: int) -> np.ndarray:
    """All ways to flip at most ``flips`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in c) for k in range(flips + 1) for c in combinations(range(bits), k)], np.uint64)


def _join_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``roots`` has the least member of each one's group."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]


def _link(prints: np.ndarray, members: np.ndarray, flips: np.ndarray, bits: int, roots: np.ndarray, masks: dict) -> None:
    """Join the ``members`` that share a variant. All variants looked at agree in the leading
    ``64 - bits`` bits; ``flips`` says how many of the other bits each member may still flip."""
    if len(members) < 2:
        return
    sizes = np.array([sum(math.comb(bits, k) for k in range(f + 1)) for f in range(int(flips.max()) + 1)])
    if bits and sizes[flips].sum() > _VARIANTS_AT_ONCE:
        own = (prints[members] >> np.uint64(bits - 1)) & np.uint64(1)
        for bit in (0, 1):
            left = flips - (own != bit)
            stay = left >= 0
            _link(prints, members[stay], left[stay], bits - 1, roots, masks)
        return
    low = prints[members] & np.uint64((1 << bits) - 1)
    variants, owners = [], []
    for f in np.unique(flips).tolist():
        if (bits, f) not in masks:
            masks[bits, f] = _masks(bits, f)
        of = flips == f
        variants.append((low[of, None] ^ masks[bits, f]).ravel())
        owners.append(np.repeat(members[of], len(masks[bits, f])))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(shared):
        hit = shared[np.minimum(np.searchsorted(shared, variants), len(shared) - 1)] == variants
        variants, owners = variants[hit], owners[hit]
        order = np.argsort(variants, kind="stable")
        variants, owners = variants[order], owners[order]
        same = variants[1:] == variants[:-1]
        _join_groups(roots, owners[1:][same], owners[:-1][same])


def link_fingerprints(prints: DataFrame, max_bits: int = 4, prefix_bits: int | None = None) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``max_bits`` (an even number) apart.

    ``prints`` has one long column of distinct values. Any two within reach are connected by the
    result, directly or through others within reach, and nothing else is. One task compares the
    variants of one prefix and returns a link per fingerprint and not per pair, so a dense group
    costs no more than its members.
    """
    reach = max_bits // 2
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    name = prints.columns[0]
    if prefix_bits is None:
        variants = prints.count() * len(_masks(BITS, reach))
        prefix_bits = max(4, math.ceil(math.log2(max(1, variants / (2 * _VARIANTS_AT_ONCE)))))
    low = BITS - prefix_bits

    def send(batches):
        flips = _masks(prefix_bits, reach)
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(own), 1 << 14):
                part = own[start : start + (1 << 14)]
                prefixes = ((part[:, None] >> np.uint64(low)) ^ flips).ravel()
                order = np.argsort(prefixes, kind="stable")
                values = np.repeat(part, len(flips))[order]
                found, first = np.unique(prefixes[order], return_index=True)
                offsets = pa.array(np.append(first, len(values)), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), lists], ["prefix", "prints"])

    def compare(key, table):
        own = np.unique(table["prints"].combine_chunks().flatten().to_numpy()).view(np.uint64)
        apart = np.bitwise_count((own >> np.uint64(low)) ^ np.uint64(key[0].as_py())).astype(np.int64)
        roots = np.arange(len(own))
        _link(own, roots.copy(), reach - apart, low, roots, {})
        moved = np.flatnonzero(roots != np.arange(len(own)))
        signed = own.view(np.int64)
        return pa.table({"a": signed[moved], "b": signed[roots[moved]]})

    sent = prints.select(F.col(name)).mapInArrow(send, "prefix long, prints array<long>")
    return sent.groupBy("prefix").applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: its id, its ``fingerprint`` (long), the ``component`` it belongs to
    (named by a fingerprint) and ``component_id``, the smallest id in that component.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or fewer, and a
    component holds all that can be reached over such links. Texts without words share
    fingerprint 0 and are linked like any other. Null ids take part and come last: a component
    has a null ``component_id`` only if all its ids are null.
    """
    checkpoint_dir(docs.sparkSession)
    prints = add_fingerprints(docs.select(F.col(id_col), F.col(text_col).alias("text")), "text", shingle_words).drop("text").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_least")).checkpoint()
    components = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    named = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    labels = add_group_minimum(named.checkpoint(), "component", "_least", "component_id").drop("_least")
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component", "component_id")


def keep_one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """All columns of ``docs``, with one document left of each near-duplicate group: the one with
    the smallest id. Of rows that repeat id and text, one stays. Null ids count as largest."""
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    keyed = docs.select(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), key.alias("row")).alias("_doc"), F.col(text_col).alias("text"))
    groups = near_duplicate_groups(keyed, "_doc", "text", shingle_words, max_bits)
    kept = groups.groupBy("component").agg(F.min("_doc").alias("_doc")).select(F.col("_doc.row").alias("_row"))
    return docs.withColumn("_row", key).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
