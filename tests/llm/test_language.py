import random

from memberlens.llm.language import UNDETERMINED, identify_language, train_language_model

# Made-up words: each language has endings of its own.
ENDINGS = {"aa": ["ing", "ed", "th"], "bb": ["ung", "keit", "sch"], "cc": ["eau", "oux", "tre"]}


def sentence(lang, rng, words=12):
    return " ".join("".join(rng.choice("bdfglmnprs") + rng.choice("aeiou") for _ in range(2)) + rng.choice(ENDINGS[lang]) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(1)
    rows = [(sentence(lang, rng), lang) for lang in ENDINGS for _ in range(60)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    new = [(sentence(lang, rng), lang) for lang in ENDINGS for _ in range(40)]
    found = identify_language(spark.createDataFrame(new, "text string, lang string"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
    assert all(0 < r["score"] <= 1 for r in found)


def test_odd_texts_and_columns(spark):
    model = train_language_model(spark.createDataFrame([("the thing", "aa"), (None, "aa"), ("die zeitung", "bb"), ("x", None)], "text string, lang string"))
    assert model.languages == ("aa", "bb")
    rows = [(1, None, "kept"), (2, "", "kept"), (3, "12 ² !?", "kept"), (4, "thing " * 50_000, "kept"), (4, "THE THING", "kept")]
    out = identify_language(spark.createDataFrame(rows, "id int, text string, score string"), model)
    assert out.columns == ["id", "text", "lang_pred", "score"]
    assert [(r["id"], r["lang_pred"]) for r in out.orderBy("id").collect()] == [(1, UNDETERMINED), (2, UNDETERMINED), (3, UNDETERMINED), (4, "aa"), (4, "aa")]


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = train_language_model(empty)
    assert identify_language(empty, model).count() == 0
    assert identify_language(spark.createDataFrame([("word",)], "text string"), model).head()["lang_pred"] == UNDETERMINED


def test_copies_and_large_languages_crowd_nothing_out(spark):
    copies = [(f"only{c}", c * 2) for c in "abcdefgh" for _ in range(200)]
    model = train_language_model(spark.createDataFrame(copies, "text string, lang string"), texts_per_language=5)
    assert set(model.words) == {f"only{c}" for c in "abcdefgh"}
    rows = [(f"one two three four five {'six ' * i}", "aa") for i in range(50)] + [("rare word", "bb")]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), words_per_language=2)
    assert set(model.words) == {"six", "five", "rare", "word"}
