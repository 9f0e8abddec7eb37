"""Language identification: known words first, shorter and shorter letter groups for the rest.

A model holds, per language, the log frequency of common words and of the character n-grams
of those words. A text's words vote with their log frequencies. A word that the model doesn't
know votes with its longest known n-grams: those of 5 characters if any is known, else 4, and
so on down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.batches import append_columns, slices, texts
from memberlens.operators.ranking import row_index

UNDETERMINED = "und"
LONGEST_GRAM = 5
_WORDS = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row of log frequencies (one per language) for each word and n-gram."""

    languages: tuple[str, ...]
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray


def _grams(word: str, n: int) -> list[str]:
    padded = f"^{word}$"
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def _log_frequencies(counts: dict[str, np.ndarray], languages: int) -> np.ndarray:
    table = np.array(list(counts.values()), dtype=np.float64).reshape(-1, languages)
    return np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * max(1, len(table))))


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 2000,
    words_per_language: int = 10_000,
) -> LanguageModel:
    """Count words per language in a sample of labelled texts.

    About ``texts_per_language`` different texts of each language are read (chosen by a hash of the
    text, so a rerun picks the same; copies count once) and at most ``words_per_language`` words of
    each language are kept, most frequent first. Both bound the model, whatever the input's size.
    Rows without text or language teach nothing; with no labelled row at all the model knows no
    language and every text is undetermined.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), {}, {}, np.zeros((0, 0), dtype=np.float32))
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(min(1.0, texts_per_language / n))) for k, n in sizes.items()))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found: dict[str, Counter] = defaultdict(Counter)
                for text, lang in zip(texts(part, "text"), texts(part, "lang")):
                    found[lang].update(_WORDS.findall(text.lower()))
                flat = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
                if flat:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*flat)], ["lang", "word", "n"])

    counts = rows.where(drawn).distinct().mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    ranked = row_index(counts, ["lang", F.desc("n"), "word"], "rank")
    first = F.broadcast(ranked.groupBy("lang").agg(F.min("rank").alias("first")))
    kept = ranked.join(first, "lang").where(F.col("rank") - F.col("first") < words_per_language).select("lang", "word", "n").collect()

    at = {lang: i for i, lang in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(LONGEST_GRAM)]
    for lang, word, n in kept:
        words[word][at[lang]] += n
        for size in range(1, LONGEST_GRAM + 1):
            for gram in _grams(word, size):
                grams[size - 1][gram][at[lang]] += n
    weights = np.concatenate([_log_frequencies(t, len(languages)) for t in (words, *grams)]).astype(np.float32)
    names = {g: len(words) + i for i, g in enumerate(chain.from_iterable(grams))}
    return LanguageModel(languages, {w: i for i, w in enumerate(words)}, names, weights)


class _WordRows(dict):
    """Row of ``weights`` for each word; an unseen word gets a new row from its n-grams."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.used = model, len(model.weights)
        self.weights = np.concatenate([model.weights, np.zeros((_CACHED_WORDS, len(model.languages)), dtype=np.float32)])

    def __missing__(self, word: str) -> int:
        if self.used == len(self.weights):
            self.weights = np.concatenate([self.weights, np.zeros_like(self.weights)])
        for size in range(LONGEST_GRAM, 0, -1):
            if rows := [r for g in _grams(word, size) if (r := self.model.grams.get(g)) is not None]:
                self.weights[self.used] = self.model.weights[rows].mean(axis=0)
                break
        self[word] = self.used
        self.used += 1
        return self.used - 1


def identify_language(df: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the most likely language of each text and its probability among the known ones.

    A null text and one without letters are ``und`` with score 0, as is every text when the
    model knows no language. Equal scores go to the language first in alphabetical order. Words
    are letter runs of the whole text, in lower case.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        rows = _WordRows(shared.value)
        languages = shared.value.languages

        def compute(batch):
            nonlocal rows
            if len(rows) > len(shared.value.words) + _CACHED_WORDS:
                rows = _WordRows(shared.value)
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            words, sizes, at = [], [], []
            for i, text in enumerate(texts(batch, text_col)):
                found = _WORDS.findall(text.lower()) if text and languages else []
                if any(c.isalpha() for w in found for c in w):
                    words += found
                    sizes.append(len(found))
                    at.append(i)
            if at:
                codes = np.fromiter(map(rows.__getitem__, words), dtype=np.int64, count=len(words))
                starts = np.cumsum([0, *sizes[:-1]])
                total = np.stack([np.add.reduceat(rows.weights[codes, k], starts, dtype=np.float64) for k in range(len(languages))], axis=1)
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                scores[at] = 1 / odds.sum(axis=1)
                for i, best in zip(at, total.argmax(axis=1)):
                    names[i] = languages[best]
            return [pa.array(names, pa.string()), pa.array(scores)]

        return compute

    return append_columns(df, text_col, f"`{lang_col}` string, `{score_col}` double", start)
