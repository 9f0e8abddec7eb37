import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from memberlens.functions.text import clean_distinct_words, letter_tokens, split_words, whitespace_tokens


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_split_words_edges(spark):
    # made-up message texts for the test
    got = _apply(spark, split_words, ["A  b  ", " a", "", "   ", None, "x\ty z!"])
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x\ty", "z!"]]


def test_clean_distinct_words_edges(spark):
    # made-up message texts for the test
    got = _apply(spark, clean_distinct_words, ["Hi, hi! ?? café", "a\nb", None])
    assert got == [["hi", "", "caf"], ["ab"], None]


def test_letter_tokens_edges(spark):
    # made-up essay texts for the test;
    # a letter outside the Basic Multilingual Plane (mathematical bold A) fails the test
    got = _apply(spark, letter_tokens, ["The été ab end. x1y the", None, "abc def ab\U0001d400c abc\n\ndef"])
    assert got == [["the", "été", "the"], [], ["abc", "def"]]


def test_whitespace_tokens_edges(spark):
    got = _apply(spark, whitespace_tokens, ["A\tb  c \n", "", " \t\n", None, " x"])
    assert got == [["a", "b", "", "c"], [""], [], [""], ["", "x"]]


def _java_split(text, sep_chars):
    """Split on each separator character, dropping trailing empty pieces ('' stays [''])."""
    if text == "":
        return [""]
    pieces, current = [], ""
    for ch in text:
        if ch in sep_chars:
            pieces.append(current)
            current = ""
        else:
            current += ch
    pieces.append(current)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


_ALPHABET = st.sampled_from(list("aB zé\t\n\r\x0b\x0c.,!7") + ["\U0001f600", "\U0001d400", "ß"])
_TEXTS = st.lists(st.text(alphabet=_ALPHABET, max_size=12), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None)
@given(_TEXTS)
def test_tokenizers_match_reference_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = df.select("i", split_words("t").alias("s"), whitespace_tokens("t").alias("w"),
                    letter_tokens("t").alias("l"), clean_distinct_words("t").alias("c")).collect()
    for r in sorted(got, key=lambda r: r.i):
        t = texts[r.i]
        low = t.lower()
        assert r.s == _java_split(low, " ")
        assert r.w == _java_split(low, " \t\n\r\x0b\x0c")
        pieces = _java_split(low, " \t\n\r\x0b\x0c") if low else []
        assert r.l == [p for p in pieces if len(p) >= 3 and all(c.isalpha() and ord(c) <= 0xFFFF for c in p)]
        cleaned = ["".join(c for c in p if c in "abcdefghijklmnopqrstuvwxyz0123456789") for p in _java_split(low, " ")]
        assert r.c == list(dict.fromkeys(cleaned))
