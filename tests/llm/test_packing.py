import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from memberlens.llm.byte_pairs import read_ranks
from memberlens.llm import packing
from memberlens.llm.packing import pack_pieces, packing_patterns, token_pieces


@pytest.mark.parametrize("demand", [{}, {1: 1}, {7: 5}, {10: 3, 4: 1000}, {6: 50, 5: 50, 4: 50, 3: 1}, {i: i * 7 % 40 for i in range(1, 65)}])
def test_patterns_hold_all_pieces_without_much_waste(demand):
    room, held = 64, {}
    patterns = packing_patterns(demand, room)
    for sizes, times in patterns:
        assert sum(sizes) <= room and times > 0
        for size in sizes:
            held[size] = held.get(size, 0) + times
    assert held == {s: n for s, n in demand.items() if n}
    if (total := sum(s * n for s, n in demand.items())) > 1000:
        assert sum(n for _, n in patterns) <= 1.1 * total / room + 1


@pytest.mark.parametrize("step", [1, 4])
@pytest.mark.parametrize("least, most", [(200, 400), (340, 520), (600, 700), (1, 1024), (1000, 1024)])
def test_cuts_fill_what_no_pattern_can(least, most, step):
    rng = np.random.default_rng(least)
    lengths = np.sort(rng.integers(least, most + 1, 20_000))
    sizes = -(-lengths // step)
    demand = dict(zip(*(x.tolist() for x in np.unique(sizes, return_counts=True))))
    places = packing._assign(packing_patterns(demand, 1024 // step), 1024 // step, 4 // step)
    piece, before, part, sequence, slot = packing._fragments(places, np.arange(len(lengths)), lengths, step).T
    assert (np.bincount(piece, part) == lengths).all() and (part > 0).all()
    order = np.lexsort([before, piece])
    follows = piece[order][1:] == piece[order][:-1]
    assert ((before + part)[order][:-1] == before[order][1:])[follows].all()
    assert len(set(zip(sequence, slot))) == len(piece)
    used = np.bincount(sequence, part)
    assert used.max() <= 1024 and (used > 0).all()
    assert 1 - used.sum() / 1024 / len(used) < (0.005 if step == 1 else 0.02)
    assert len(piece) <= len(lengths) + len(used)  # at most one cut per gap


def test_every_id_is_in_one_place(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    ranks = read_ranks(spark, vocabulary + ".tiktoken")
    rng = random.Random(7)
    texts = [None, "", "word", "a <|endoftext|> b", "long text " * 3000, "a" + "\n" * 1_000_000 + "b", *(" ".join("xy" * rng.randint(1, 4) for _ in range(rng.randint(0, 900))) for _ in range(60)), *["same text"] * 40]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    rows = pack_pieces(token_pieces(docs, ranks, length=256), 256).orderBy("sequence_id", "offset").collect()

    plain = Tokenizer.from_file(vocabulary + ".json")
    plain.encode_special_tokens = True
    ids = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    covered = {i: np.zeros(len(x), int) for i, x in enumerate(ids)}
    ends = {}
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        covered[r["doc_id"]][r["start"] : r["start"] + r["length"]] += 1
        assert (zlib.crc32(piece.tobytes()), len(piece), r["doc_tokens"]) == (r["ids_crc32"], r["length"], len(ids[r["doc_id"]]))
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert all((c == 1).all() for c in covered.values())
    assert max(ends.values()) <= 256 and sum(ends.values()) > 0.99 * 256 * (len(ends) - 1)
    assert pack_pieces(token_pieces(docs.limit(0), ranks)).count() == 0
