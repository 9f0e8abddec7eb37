"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence give full sequences and a rest. The rests, and all shorter
documents, are a cutting-stock problem: a pattern says how many pieces of which lengths share a
sequence, and a linear program chooses how often to use each pattern so that the fewest
sequences hold all pieces. There are far too many patterns to list, so they are generated one at
a time: a knapsack over the program's prices finds the pattern that would help most, until none
helps. The program sees only a histogram of lengths, so its size doesn't depend on the corpus.

Some lengths don't fill a sequence in any pattern. So the emptiest sequences are taken apart again,
and their pieces, cut where needed, fill the gaps in the others.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import slices, texts
from memberlens.llm.byte_pairs import SPLIT, shared_coder
from memberlens.operators.ranking import row_index
from memberlens.session import scratch_path

_PIVOTS = 300  # patterns generated at most; the first ones are already close to the bound, and cuts make up for the rest
_LEAST_GAP = 1 / 256  # part of a sequence that may stay empty; pieces are only cut to fill larger gaps


@lru_cache(2)
def _encoder(shared) -> tiktoken.Encoding:
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})


def _token_ids(shared, text: str) -> np.ndarray:
    try:
        return _encoder(shared).encode_to_numpy(text, disallowed_special=())
    except ValueError:  # its pattern matcher gives up on about a million blanks in a row
        return shared_coder(shared).encode_words([text])[0]


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut each document's token ids, with ``end_id`` after them, into pieces of at most ``length``.

    ``ranks`` is a byte-level vocabulary (see ``read_ranks``); its special tokens are ordinary text
    here. Returns per piece the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids_crc32`` (checksum of ``ids``), ``doc_tokens`` and ``ids``, as little-endian unsigned 32-bit
    numbers.
    A null or empty text is one piece that holds ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    narrow = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    schema = narrow.select(id_col).schema
    for name in ("start", "length", "ids_crc32", "doc_tokens"):
        schema = schema.add(name, "long")
    schema = schema.add("ids", "binary")

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "_text"):
                rows, pieces, contents = [], [], []
                for row, text in enumerate(texts(part, "_text")):
                    ids = np.append(_token_ids(shared, text or ""), end_id).astype("<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        rows.append(row)
                        pieces.append((start, len(piece), zlib.crc32(piece), len(ids)))
                        contents.append(piece.tobytes())
                columns = [pa.array(c) for c in np.array(pieces, np.int64).T]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *columns, pa.array(contents, pa.binary())], schema.names)

    return narrow.mapInArrow(cut, schema)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """How many pieces of each size make the most valuable pattern (an unbounded knapsack)."""
    worth = np.full(room + 1, -1.0)
    worth[sizes] = prices
    value, chosen = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for space in range(1, room + 1):
        options = worth[1 : space + 1] + value[space - 1 :: -1][:space]
        best = int(options.argmax())
        if options[best] > value[space - 1]:
            value[space], chosen[space] = options[best], best + 1
        else:
            value[space] = value[space - 1]
    pattern, space, at = np.zeros(len(sizes)), room, {int(s): i for i, s in enumerate(sizes)}
    while space > 0:
        if chosen[space]:
            pattern[at[int(chosen[space])]] += 1
        space -= int(chosen[space]) or 1
    return pattern


def _first_patterns(sizes: np.ndarray, wanted: np.ndarray, room: int) -> np.ndarray:
    """A good basis to start from: fill a sequence with the largest sizes that fit, use that pattern
    until one of its sizes runs out, and go on with the others."""
    basis, left = np.diag((room // sizes).astype(np.float64)), wanted.copy()
    while len(open_sizes := np.flatnonzero(left > 0)):
        pattern, space = np.zeros(len(sizes)), room
        for i in open_sizes[::-1]:
            pattern[i] = min(space // sizes[i], np.ceil(left[i]))
            space -= pattern[i] * sizes[i]
            if space < sizes[open_sizes[0]]:
                break
        used = np.flatnonzero(pattern)
        runs_out = used[(left[used] / pattern[used]).argmin()]
        left[used] -= left[runs_out] / pattern[runs_out] * pattern[used]
        left[runs_out] = 0
        left[left < 1e-9 * wanted] = 0
        basis[:, runs_out] = pattern
    return basis


def packing_patterns(demand: dict[int, int], room: int) -> list[tuple[list[int], int]]:
    """Patterns (sizes, largest first) and how often to use each, to hold ``demand[size]`` pieces
    of each size in sequences with ``room``.

    Column generation on the linear program, until it is within one sequence or 0.01 % of a
    lower bound, or ``_PIVOTS`` patterns have been tried. The solution is rounded down; the few pieces left over go, largest first, to the
    first sequence with room.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(s)] for s in sizes], np.float64)
    basis = _first_patterns(sizes, wanted, room)
    # By singular values: in a process that has forked, `inv` can wait for ever on threads that are gone.
    inverse = np.linalg.pinv(basis)
    bound = sizes @ wanted / room
    for _ in range(_PIVOTS):
        prices = inverse.sum(axis=0)
        value = prices @ wanted
        if value - bound <= max(1.0, 1e-4 * value):
            break
        pattern = _best_pattern(prices, sizes, room)
        bound = max(bound, value / max(1.0, prices @ pattern))
        if prices @ pattern <= 1 + 1e-7:
            break
        change, used = inverse @ pattern, inverse @ wanted
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leave = int(ratio.argmin())
        basis[:, leave] = pattern
        row = inverse[leave] / change[leave]
        inverse -= np.outer(change, row)
        inverse[leave] = row
    times = np.floor(np.maximum(inverse @ wanted, 0) + 1e-6).astype(np.int64)
    left, out = wanted.astype(np.int64), []
    for column, n in zip(basis.T.astype(np.int64), times.tolist()):
        held = column > 0
        n = min(n, int((left[held] // column[held]).min()))
        if n:
            left -= n * column
            out.append((np.repeat(sizes, column)[::-1].tolist(), n))
    open_sequences: list[list[int]] = []
    spaces: list[int] = []
    for size, n in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(n):
            at = next((i for i, space in enumerate(spaces) if space >= size), len(spaces))
            if at == len(spaces):
                open_sequences.append([])
                spaces.append(room)
            open_sequences[at].append(size)
            spaces[at] -= size
    return out + [(list(p), n) for p, n in Counter(map(tuple, open_sequences)).items()]


@dataclass
class _Places:
    """Where pieces go, in the order of their ranks. ``runs`` has a row per stretch of ranks with places in
    successive sequences: the first rank, the first sequence, the slot in it, and for pieces that fill gaps
    where they begin among all of those (else -1) and how far apart. ``gaps`` has a row per stretch of sequences with a gap: where it begins among
    all gaps, its size, the first sequence and the slot after the last one taken."""

    runs: np.ndarray
    gaps: np.ndarray


def _assign(patterns: list[tuple[list[int], int]], room: int, least_gap: int) -> _Places:
    """Number the patterns' sequences, the fullest first, and take the last ones apart as far as the gaps
    in the others hold their pieces."""
    patterns = sorted(patterns, key=lambda p: -sum(p[0]))
    used = np.array([sum(p) for p, _ in patterns], np.int64)
    times = np.array([n for _, n in patterns], np.int64)
    gap = np.where(room - used >= least_gap, room - used, 0)
    # Sequences kept of each pattern: of the one where the gaps before it and the pieces after it meet, a part.
    gaps_before, left_from = np.cumsum(gap * times) - gap * times, np.cumsum((used * times)[::-1])[::-1]
    kept = np.clip(-((gaps_before - left_from) // (gap + used)), 0, times)
    firsts = np.cumsum(kept) - kept

    places: dict[int, list[tuple]] = {}
    filled = 0
    for i, (pattern, _) in enumerate(patterns):
        for slot, size in enumerate(pattern):
            own = places.setdefault(size, [])
            if kept[i]:
                own.append((kept[i], firsts[i], slot, -1, 0))
            if times[i] > kept[i]:
                own.append((times[i] - kept[i], 0, 0, filled, size))
                filled += int(times[i] - kept[i]) * size
    runs = np.array([run for size in sorted(places) for run in places[size]], np.int64).reshape(-1, 5)
    runs[:, 0] = np.cumsum(runs[:, 0]) - runs[:, 0]
    # The largest gaps are filled first.
    open_gaps = [i for i in np.argsort(-gap, kind="stable") if gap[i] and kept[i]]
    spaces = np.array([(gap[i] * kept[i], gap[i], firsts[i], len(patterns[i][0])) for i in open_gaps], np.int64).reshape(-1, 4)
    spaces[:, 0] = np.cumsum(spaces[:, 0]) - spaces[:, 0]
    return _Places(runs, spaces)


def _fragments(places: _Places, ranks: np.ndarray, lengths: np.ndarray, step: int) -> np.ndarray:
    """Where pieces go: rows of (piece, ids before the fragment, its length, sequence, slot)."""
    run = places.runs[np.searchsorted(places.runs[:, 0], ranks, side="right") - 1]
    turn = ranks - run[:, 0]
    whole = run[:, 3] < 0
    out = [np.column_stack([np.flatnonzero(whole), np.zeros(whole.sum(), np.int64), lengths[whole], (run[:, 1] + turn)[whole], run[whole, 2]])]
    rows = np.flatnonzero(~whole)
    at, done = (run[rows, 3] + turn[rows] * run[rows, 4]) * step, np.zeros(len(rows), np.int64)
    while len(rows):
        begin, size, first, slot = places.gaps[np.searchsorted(places.gaps[:, 0] * step, at, side="right") - 1].T
        number, inside = np.divmod(at - begin * step, size * step)
        part = np.minimum(size * step - inside, lengths[rows] - done)
        out.append(np.column_stack([rows, done, part, first + number, slot + inside]))
        at, done = at + part, done + part
        more = done < lengths[rows]
        rows, at, done = rows[more], at[more], done[more]
    return np.concatenate(out)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def pack_pieces(pieces: DataFrame, length: int = 1024, step: int = 1) -> DataFrame:
    """Assign pieces (see :func:`token_pieces`) of 1 to ``length`` ids to sequences of ``length``.

    Lengths are rounded up to a multiple of ``step`` for the program; a larger step makes it smaller
    for long sequences and wastes less than ``step`` ids per piece. Pieces are ranked by rounded length
    over the whole corpus, and the patterns' places for a length are filled in that order. Pieces that fill
    gaps may come back in parts.

    Returns the columns of ``pieces`` but ``ids``, with ``sequence_id`` and ``offset``; existing columns of
    these names are replaced. In a sequence pieces follow each other without gaps.
    """
    size = F.ceil(F.col("length") / step).cast("int")
    stored = _stored(pieces.drop("sequence_id", "offset").select("*", size.alias("_size"), F.monotonically_increasing_id().alias("_piece")), "pieces")
    demand = {r["_size"]: r["count"] for r in stored.groupBy("_size").count().collect()}
    places = _assign(packing_patterns(demand, length // step), length // step, max(1, int(length * _LEAST_GAP) // step))

    ranked = row_index(stored.drop("ids"), ["_size"], "_rank")
    schema = ranked.drop("_rank", "_size").schema
    for name in ("sequence_id", "_slot", "_from"):
        schema = schema.add(name, "long")

    def place(batches):
        for batch in batches:
            own = batch.column("length").to_numpy()
            rows, before, part, sequence, slot = _fragments(places, batch.column("_rank").to_numpy(), own, step).T
            parts = batch.take(pa.array(rows))
            changed = {"start": pa.array(parts.column("start").to_numpy() + before), "length": pa.array(part), "sequence_id": pa.array(sequence), "_slot": pa.array(slot)}
            changed["_from"] = pa.array(before, mask=part == own[rows])  # null for a whole piece
            yield pa.RecordBatch.from_arrays([changed[n] if n in changed else parts.column(n) for n in schema.names], schema.names)

    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.mapInArrow(place, schema).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    placed = _stored(placed, "placed-pieces")
    # Only pieces that were cut need their ids again. Stored apart, they are of known size, and Spark
    # can send few of them to the ids instead of all ids to them.
    own = F.substring("ids", (F.col("_from") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    cut = _stored(placed.where("_from is not null"), "cut-pieces").join(stored.select("_piece", "ids"), "_piece").withColumn("ids_crc32", F.crc32(own))
    return placed.where("_from is null").unionByName(cut.drop("ids")).drop("_piece", "_slot", "_from")
