import os
import random

import pytest
import tiktoken

from memberlens.llm.byte_pairs import SPLIT, BytePairCoder, WordCache, decode_ids, encode_texts, read_ranks

PLAIN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    "", " ", "  ", "a  b", " a\n b \t\n", "it's we'll 'S", "naïve Größe 東京 🙂🙂", "a b   c　d", "x\x1cy \x1d z", "\x85 ​﻿", "1234 5678 ²½",
    "a" * 3000, "ab" * 2000, "abcabc" * 300 + "!" * 700, " " * 500 + "x", "\n" * 300, "=-" * 400, "the <|endoftext|> end", "é ́x",
]


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PLAIN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library(ranks, library):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz" * 3 + "  \n\t.,'ÄéñЖ字🙂0123456789-_$"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 400))) for _ in range(300)]
    coder = BytePairCoder(ranks)
    encode = WordCache(coder.encode_words, room=2000)
    for at in range(0, len(texts), 40):
        for text, ids in zip(texts[at : at + 40], encode(texts[at : at + 40])):
            assert ids.tolist() == library.encode_ordinary(text), text[:50]
            assert coder.decode(ids) == text.encode()


def test_merges_of_a_small_vocabulary_that_was_not_trained():
    """Ranks in an order that no training gives, where a new pair may go before an equal one."""
    rng = random.Random(6)
    for _ in range(60):
        tokens = {"".join(rng.choice("ab") for _ in range(rng.randint(2, 5))).encode() for _ in range(12)}
        ranks = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate(rng.sample(sorted(tokens), len(tokens)))}
        coder = BytePairCoder(ranks, SPLIT)
        library = tiktoken.Encoding("own", pat_str=PLAIN, mergeable_ranks=ranks, special_tokens={})
        for size in (7, 40, 400):
            text = "".join(rng.choice("ab") for _ in range(size))
            assert coder.encode_words([text])[0].tolist() == library.encode_ordinary(text)


def test_round_trip_of_a_table(spark, ranks, library):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None])]
    df = spark.createDataFrame(rows, "id int, text string, decoded string")
    out = decode_ids(encode_texts(df, ranks), ranks).orderBy("id").collect()
    assert [(r["id"], bytes(r["decoded"]).decode(), r["ids"]) for r in out] == [(i, t or "", library.encode_ordinary(t or "")) for i, t, _ in rows]
    assert encode_texts(df.limit(0), ranks).count() == 0
