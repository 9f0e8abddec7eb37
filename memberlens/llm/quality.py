"""Rule-based quality filter that rejects most bad texts before it has to look closely.

All measures come from whole texts. A text must pass every rule, so their order changes the cost
and not the verdict: each rule's time and share of rejections are measured on a sample, and rules
run in the order of rejections per second. Texts that a rule rejects skip all later ones.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.batches import append_columns, utf8

_SYMBOLS = b"#*$%&|<>"
_WINDOW = 8
_DROP_CONTINUATION = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class TextMeasures:
    """A text and its counts, which the rules share."""

    body: bytes
    words: list[bytes]
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Callable[[TextMeasures], bool]


def _has_letter(word: bytes) -> bool:
    return word.upper() != word.lower() or max(word) >= 0x80


# Limits as usual for web corpora; each text measure is compared with the text's own size.
RULES = (
    Rule("word_length", lambda m: 2 * len(m.words) <= m.word_chars <= 15 * len(m.words)),
    Rule("symbols", lambda m: 10 * m.n_symbols <= len(m.words)),
    Rule("duplicate_lines", lambda m: 10 * m.n_dup_lines <= 3 * (m.body.count(b"\n") + 1)),
    Rule("exclamations", lambda m: 5 * (m.body.count(b"!") + m.body.count(b"?")) <= len(m.words)),
    Rule("ellipses", lambda m: 10 * len(re.findall(rb"(?:\.\.\.|\xe2\x80\xa6)[ \t\r]*(?:\n|\Z)", m.body)) <= 3 * (m.body.count(b"\n") + 1)),
    Rule("bullets", lambda m: 10 * len(re.findall(rb"(?:\A|\n)[ \t]*(?:[-*+]|\xe2\x80\xa2)[ \t]", m.body)) <= 9 * (m.body.count(b"\n") + 1)),
    Rule("capitals", lambda m: 10 * len(re.findall(rb"(?<![A-Za-z])[A-Z]{2,}(?![A-Za-z])", m.body)) <= 3 * len(m.words)),
    Rule("letters", lambda m: 10 * sum(map(_has_letter, m.words)) >= 8 * len(m.words)),
    Rule("variety", lambda m: 20 * len(set(m.words)) >= min(len(m.words), 2000)),
)


def _count_repeats(words: list[bytes]) -> int:
    """Words inside any window of 8 words that the text has at least twice."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Windows of 2, 4 and 8 words get a number each, the same for equal windows.
    width = 1
    while width < _WINDOW:
        pairs = codes[:-width] * (int(codes.max()) + 1) + codes[width:]
        codes = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, repeated, 1)
    np.add.at(marks, repeated + _WINDOW, -1)
    return int((np.cumsum(marks) > 0).sum())


def measure(body: bytes) -> TextMeasures:
    words = body.split()
    lines = [x for x in body.split(b"\n") if x.strip()]
    chars = len(b"".join(words).translate(None, _DROP_CONTINUATION))
    symbols = len(body) - len(body.translate(None, _SYMBOLS))
    return TextMeasures(body, words, chars, symbols, len(lines) - len(set(lines)), _count_repeats(words))


def fails_base(m: TextMeasures) -> bool:
    """Too short, or mostly passages that the text itself repeats."""
    return len(m.words) < 20 or 100 * m.n_repeat_words > 30 * len(m.words)


def order_rules(sample: Sequence[bytes], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second on ``sample``, ties in the given order."""
    measures = [m for m in map(measure, sample) if not fails_base(m)]
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(not rule.passes(m) for m in measures)
        worth[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda r: -worth[r.name])


def judge_quality(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 300, sample_chars: int = 20_000) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept``, which says if a text passes every rule.

    Words are runs of anything but ASCII white space; a null or empty text has none and fails. The
    rules' order is set on ``sample_rows`` different texts (the first by hash) of at most
    ``sample_chars``.
    """
    text = F.col(text_col)
    short = docs.select(text.alias("text"), F.xxhash64(text).alias("hash")).where(text.isNotNull() & (F.length(text) <= sample_chars))
    last = short.select("hash").distinct().orderBy("hash").limit(sample_rows).agg(F.max("hash")).head()[0]
    drawn = short.where(F.col("hash") <= last).groupBy("hash").agg(F.first("text").alias("text")) if last is not None else short.limit(0)
    sample = [r["text"].encode() for r in drawn.orderBy("hash").collect()]
    ordered = [rules.index(r) for r in order_rules(sample, rules)]

    def start():
        cascade = [rules[i] for i in ordered]

        def compute(batch):
            rows = []
            for body in utf8(batch, text_col):
                m = measure(body)
                failed = fails_base(m)
                kept = not failed and all(rule.passes(m) for rule in cascade)
                rows.append((len(m.words), m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed, kept))
            return [pa.array(c) for c in zip(*rows)]

        return compute

    added = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return append_columns(docs, text_col, added, start)
