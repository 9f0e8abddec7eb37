import heapq
import random

from memberlens.llm.conversations import repair_conversations, search_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def every_path(turns):
    """The cheapest repair by trying states in order of cost, then of the edits' names."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if 2 * at == len(turns) and last in ("", "a"):
            return cost, audit
        due = NEXT[last][-1]
        heapq.heappush(heap, (cost + 2, audit + "I", at, due))
        if 2 * at < len(turns):
            role, fault = turns[2 * at], turns[2 * at + 1]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if fault in "t.":
                left = cost + (fault == "t")
                heapq.heappush(heap, (left + 2, audit + "R", at + 1, due))
                if role in NEXT[last]:
                    heapq.heappush(heap, (left, audit + "K", at + 1, role))


def test_search_finds_the_cheapest_and_first_repair():
    rng = random.Random(5)
    for n in [*range(7)] * 400 + [60] * 20:
        turns = "".join(rng.choice("uauas-") + rng.choice("...tbd") for _ in range(n))
        cost, path = search_repair(turns)
        assert (cost, "".join(name for name, _ in path)) == every_path(turns), turns


def test_long_conversations_are_searched_in_reasonable_time():
    rng = random.Random(6)
    turns = "".join(("ua"[i % 2] if rng.random() < 0.95 else rng.choice("uas-")) + rng.choice("." * 20 + "tbd") for i in range(20_000))
    cost, path = search_repair(turns)
    assert sum(name != "I" for name, _ in path) == 20_000


# made-up chat turns for the test
TURNS = [
    (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 3, "assistant", "Hi!", "x"),  # one number missing
    (2, 0, "user", "A question", "x"), (2, 0, "user", "A question", "x"), (2, 1, "assistant", " \t", "x"),  # truncated, repeated, blank
    (3, 5, "assistant", "First.", "x"), (3, None, "user", "Zeroth.", "x"),
    (4, 0, None, "No role.", "x"), (4, 1, "user", None, "x"),
    (None, None, "user", "No id.", "x"), (None, None, "assistant", "None either.", "x"),
]


def test_faults_edits_and_repaired_turns(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, Position string").repartition(4)
    repair = repair_conversations(df)
    found = {r[0]: tuple(r)[1:] for r in repair.conversations.collect()}
    # Turns without a number are ordered by role, so the assistant comes first here.
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KKK"),
        2: (0, 1, 1, 1, 1, 9, "DDD"),
        3: (0, 0, 0, 0, 0, 0, "KK"),
        4: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 4, "IKKI"),
    }
    turns = {}
    for conv, position, role, text in sorted(map(tuple, repair.turns.collect()), key=lambda r: (r[0] or 0, r[1])):
        turns.setdefault(conv, []).append((position, role, text))
    assert turns[1] == [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!")]
    assert turns[3] == [(0, "user", "Zeroth."), (1, "assistant", "First.")]
    assert 2 not in turns and 4 not in turns


def test_long_conversation_and_long_text(spark):
    rows = [(7, i, "assistant" if i % 2 else "user", f"{i} " + "word " * (40_000 if i == 9 else 1) + ".") for i in range(3_000)]
    rows[5] = (7, 5, "user", "out of turn.")
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    (row,) = repair.conversations.collect()
    assert (row.illegal, row.cost, row.audit) == (2, 2, "K" * 5 + "R" + "K" * 2994)
    turns = {r.position: (r.role, r.text) for r in repair.turns.collect()}
    assert [turns[i] for i in range(3_000)] == [("assistant", "out of turn.") if i == 5 else r[2:] for i, r in enumerate(rows)]


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.conversations.count() == 0 and repair.turns.count() == 0
