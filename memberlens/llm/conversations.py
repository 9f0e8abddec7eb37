"""Repair of conversations whose turns are damaged or out of order.

A sound conversation is empty, or has user and assistant in turn, the assistant last, with at most
one system turn before them. The cheapest edits that make one are found by iterative-deepening A*:
a depth-first search that tries edits in alphabetical order and gives up a path once its cost and
the least that is still to come exceed a bound; the bound rises until a path gets through. States that
failed are remembered with the cost they were allowed. The first path through is the answer.

The search sees a turn as two characters. Texts never meet in one place: turns are numbered over
the whole table, and the edits are joined back to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from memberlens.operators.ranking import row_index
from memberlens.session import checkpoint_dir

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free, and leaving one truncated costs 1
BLANKS = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}

# The roles that may follow a turn, by initials; "" is the start of the conversation.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_MAY_END = ("", "a")
_CHUNK = 1 << 16  # turns that are gathered at a time


def _least_costs(turns: str) -> list[dict[str, int]]:
    """For every turn and every role before it, a cost that the rest can't be repaired below.

    Blank, repeated and truncated turns have their own least costs. Of the others, each edit costs
    at least 2 more and mends at most two neighbouring pairs that may not follow each other.
    """
    after, run, other, own = None, 0, 0, 0
    costs = []
    for at in range(len(turns) // 2, -1, -1):
        if at < len(turns) // 2:
            role, fault = turns[2 * at], turns[2 * at + 1]
            if fault in "bd":
                own += DELETE
            else:
                own += TRUNCATED * (fault == "t")
                if _fits(role, after):
                    run, other = 0, other + (run + 1) // 2
                else:
                    run += 1
                after = role
        costs.append({last: own + 2 * (other + (run + 1 + (not _fits(last, after))) // 2) for last in _NEXT})
    return costs[::-1]


def _fits(role: str, after: str | None) -> bool:
    return role in _MAY_END if after is None else after in _NEXT.get(role, "")


def _edits(turns: str, at: int, last: str) -> list[tuple[str, int, int, str]]:
    """The edits that may come next, in alphabetical order: name, cost, next turn, role before that."""
    due = _NEXT[last][-1]
    insert = ("I", INSERT, at, due)
    if 2 * at == len(turns):
        return [insert]
    role, fault = turns[2 * at], turns[2 * at + 1]
    edits = [("D", DELETE, at + 1, last), insert]
    if fault not in "bd":
        left = TRUNCATED * (fault == "t")
        if role in _NEXT[last]:
            edits.append(("K", left, at + 1, role))
        edits.append(("R", REROLE + left, at + 1, due))
    return edits


def search_repair(turns: str) -> tuple[int, list[tuple[str, str]]]:
    """The cost of the cheapest repair and its edits, alphabetically first among equally cheap ones.

    ``turns`` has two characters per turn: the role's initial (``-`` for one that fits nowhere) and
    ``b`` for blank, ``d`` for repeated, ``t`` for truncated or ``.`` for sound. An edit is its initial
    (delete, insert, keep, rerole) with the role that the turn ends up with; a deleted one has none.
    """
    least, length = _least_costs(turns), len(turns) // 2
    failed: dict[tuple[int, str], int] = {}
    bound = least[0][""]
    while True:
        path = []
        states = [(0, "", bound, iter(_edits(turns, 0, "")))]
        while states:
            at, last, left, edits = states[-1]
            if at == length and last in _MAY_END:
                return bound - left, path
            for name, cost, then, role in edits:
                rest = left - cost
                if least[then][role] <= rest and failed.get((then, role), -1) < rest:
                    path.append((name, "" if name == "D" else role))
                    states.append((then, role, rest, iter(_edits(turns, then, role))))
                    break
            else:
                failed[at, last] = left
                states.pop()
                if path:
                    path.pop()
        bound += 1


_search_often = lru_cache(1 << 14)(search_repair)  # short conversations are often alike


def _summary_and_edits(chunks: list[dict]) -> Iterator[dict]:
    """One conversation's findings, with its edits in parts of at most ``_CHUNK``."""
    codes = "".join(c["codes"] for c in chunks)
    cost, path = (_search_often if len(codes) < 100 else search_repair)(codes)
    numbered = [c for c in chunks if c["least"] is not None]
    shared = sum(a["most"] == b["least"] for a, b in pairwise(numbered))
    gaps = numbered[-1]["most"] - numbered[0]["least"] + 1 - sum(c["numbers"] for c in numbered) + shared if numbered else 0
    found = {
        "gaps": gaps, "blank": codes.count("b"), "duplicate": codes.count("d"), "truncated": codes.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(codes[::2])),
        "cost": cost, "audit": "".join(name for name, _ in path),
    }
    n, edits, start = chunks[0]["n"], [], 0
    for name, role in path:
        if name != "D":
            edits.append({"n": None if name == "I" else n, "role": None if name == "K" else ROLES[role]})
        n += name != "I"
        if len(edits) == _CHUNK:
            yield {**found, "start": start, "edits": edits}
            edits, start = [], start + _CHUNK
    if edits or not start:
        yield {**found, "start": start, "edits": edits}


@dataclass
class Repair:
    """``conversations`` has one row per conversation, ``turns`` the repaired turns, numbered from 0."""

    conversations: DataFrame
    turns: DataFrame


def _code(role: Column, text: Column) -> Column:
    """The two characters for a turn; a repeated one isn't known yet."""
    end = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    initial = F.left(role, F.lit(1))
    fault = F.when(end == "", "b").when(end.isin(".", "!", "?"), ".").otherwise("t")
    return F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)


def repair_conversations(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Find what is wrong with every conversation and repair it at the least cost.

    Turns are taken by number, null first; those of one number by role and text. A turn is blank
    (white space only), repeated (role and text seen earlier in the conversation), truncated (it
    doesn't end in ``.``, ``!`` or ``?``) or sound; its first fault counts. Blank and repeated turns
    must be deleted, at cost 3; other turns may be. Giving a turn another role costs 2, an inserted
    turn without text 2, and a truncated turn that stays 1. A null role or text counts as one space,
    and turns with a null id are one conversation. Other columns are ignored.

    ``conversations`` has the id, ``gaps`` (numbers missing between the first turn and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that may not follow each other),
    ``cost`` and ``audit`` (the edits' initials). ``turns`` has the id, ``position``, role and text.
    """
    checkpoint_dir(df.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    own = F.col(id_col)
    copy = F.unhex(F.md5(F.concat_ws(":", own.isNull().cast("string"), own.cast("string"), F.length(role).cast("string"), role, text)))
    turns = df.select(own.alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), copy.alias("copy"))

    # Texts stay behind: their start and a checksum order the turns of one number.
    narrow = turns.select("id", "turn", "copy", F.left("role", F.lit(64)).alias("role"), F.left("text", F.lit(64)).alias("head"), _code(F.col("role"), F.col("text")).alias("code"))
    ordered = row_index(narrow, ["id", F.col("turn").asc_nulls_first(), "role", "head", "copy"], "n").drop("role", "head")
    first = ordered.groupBy("copy").agg(F.min("n").alias("n"))
    marked = ordered.join(first.select("n", F.lit(True).alias("first")), "n", "left")
    repeated = F.col("first").isNull() & ~F.endswith("code", F.lit("b"))
    code = F.when(repeated, F.concat(F.left("code", F.lit(1)), F.lit("d"))).otherwise(F.col("code"))
    chunks = marked.groupBy("id", F.floor(F.col("n") / _CHUNK).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("n", code.alias("code")))).alias("codes"),
        F.min("turn").alias("least"), F.max("turn").alias("most"), F.size(F.collect_set("turn")).alias("numbers"),
    )
    joined = F.array_join(F.transform("codes", lambda t: t["code"]), "")
    chunk = F.struct(F.get("codes", F.lit(0))["n"].alias("n"), joined.alias("codes"), "least", "most", "numbers")
    gathered = chunks.select("id", chunk.alias("chunk")).groupBy("id").agg(F.array_sort(F.collect_list("chunk")).alias("chunks"))

    summary = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    schema = StructType([gathered.schema["id"], *StructType.fromDDL(f"{summary}, start long, edits array<struct<n: long, role: string>>")])

    arrow = to_arrow_schema(schema)

    def search(batches):
        rows, held = [], 0
        for batch in batches:
            for own_id, parts in zip(batch.column("id").to_pylist(), batch.column("chunks")):
                for part in _summary_and_edits(parts.as_py()):
                    rows.append({"id": own_id, **part})
                    held += 1 + len(part["edits"])
                    if held >= _CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow)

    found = gathered.mapInArrow(search, schema).checkpoint()
    names = [f.split()[0] for f in summary.split(", ")]
    conversations = found.where("start = 0").select(F.col("id").alias(id_col), *names)

    edits = found.select("id", "start", F.posexplode("edits").alias("at", "edit"))
    edits = edits.select("id", (F.col("start") + F.col("at")).alias("position"), "edit.n", F.col("edit.role").alias("given"))
    added = edits.where("n is null").select("id", "position", F.col("given").alias("role"), F.lit("").alias("text"))
    # Turns that stay are the first of their copies, so that a checksum finds their text.
    texts = turns.groupBy("copy").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    kept = edits.where("n is not null").join(first, "n").join(texts, "copy").select("id", "position", F.coalesce("given", "role").alias("role"), "text")
    return Repair(conversations, kept.union(added).toDF(id_col, "position", role_col, text_col))
