import re

import numpy as np
import pytest

from memberlens.llm.repeated_lines import LineIndex, drop_repeated_lines


def plain(texts, min_docs, min_chars=1):
    """The rule by itself, over a list of texts."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    split = [(t or "").split("\n") for t in texts]
    docs = {}
    for lines in split:
        for k in {key(x) for x in lines}:
            docs[k] = docs.get(k, 0) + 1
    keep = lambda line: len(key(line)) < min_chars or docs[key(line)] < min_docs
    return [("\n".join(filter(keep, lines)), len(lines), sum(not keep(x) for x in lines)) for lines in split]


def test_index_finds_all_keys_and_no_others():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 2**64, 20_000, np.uint64))
    index = LineIndex.unpack(LineIndex.build(keys, np.arange(len(keys)) + 1).pack())
    assert (index.count(keys) == np.arange(len(keys)) + 1).all()
    assert len(np.unique(index._numbers(keys))) == len(keys)
    strangers = np.setdiff1d(rng.integers(0, 2**64, 20_000, np.uint64), keys)
    assert (index.count(strangers) > 0).mean() < 0.001
    assert (LineIndex.unpack(LineIndex.build(keys[:0], keys[:0]).pack()).count(keys) == 0).all()


@pytest.mark.parametrize("min_docs, min_chars, buckets", [(3, 1, 4), (3, 5, 1), (2, 2, 7)])
def test_same_as_the_plain_rule(spark, min_docs, min_chars, buckets):
    texts = [None, "", "\n", " \t\n\n", "Share This \nown 1\nÄpfel", "share this\nown 2\näpfel", "\tSHARE THIS\r\nown 3\nä", "ä\nä\nä", "ä", "x\n" * 5000 + "end", "copy\nof a text", "copy\nof a text", "copy\nof a text"]
    rows = [(i if i % 4 else None, t, "extra", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string, at int")
    out = drop_repeated_lines(docs, min_docs=min_docs, min_chars=min_chars, buckets=buckets)
    assert out.columns == ["doc_id", "text", "at", "n_lines", "n_dropped"]
    found = {r["at"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, min_docs, min_chars)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
