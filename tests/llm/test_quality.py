import random

from memberlens.llm.quality import RULES, judge_quality, order_rules


def repeats(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    marked = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            marked.update(range(i, i + 8))
    return len(marked)


def words(rng, n):
    return [rng.choice(["la", "mo", "ti", "ker", "sun"]) + rng.choice(["ra", "ne", "dol", "st"]) + rng.choice(["a", "en", "ion"]) for _ in range(n)]


def test_measures_and_verdicts(spark):
    rng = random.Random(8)
    clean = [" ".join(words(rng, 200)) + ".\nÉté " + " ".join(words(rng, 90)) + "." for _ in range(5)]
    passage = " ".join(words(rng, 12))
    bad = [
        " ".join(w + "***" for w in words(rng, 100)),
        " ".join(w.upper() + "!!" for w in words(rng, 100)),
        " | ".join(words(rng, 100)),
        " ".join([passage] * 9),
        "too short",
        "word " * 3000,
        "",
        None,
    ]
    part = f"{passage} one two {passage} {' '.join(words(rng, 150))}\nsame line\nsame line\n\n\n"
    rows = [(i, t, "x") for i, t in enumerate([*clean, *bad, part])]
    out = judge_quality(spark.createDataFrame(rows, "id int, text string, kept string")).orderBy("id").collect()
    assert [r["kept"] for r in out] == [True] * 5 + [False] * len(bad) + [True]
    for (_, text, _), r in zip(rows, out):
        own = (text or "").split()
        assert r["n_words"] == len(own) and r["word_chars"] == sum(map(len, own))
        assert r["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        if len(own) < 1000:
            assert r["n_repeat_words"] == repeats(own)
    assert out[-1]["n_dup_lines"] == 1


def test_order_changes_with_the_sample_and_not_the_verdict(spark):
    rng = random.Random(9)
    sample = [" ".join(w + "###" for w in words(rng, 60)).encode() for _ in range(50)]
    ordered = order_rules(sample)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in RULES)
    assert [r.name for r in ordered].index("symbols") < [r.name for r in ordered].index("ellipses")
    assert order_rules([]) == list(RULES)
    assert judge_quality(spark.createDataFrame([], "text string")).count() == 0
