import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from memberlens.llm.source_mix import mix_sources, share_targets


def plain_targets(sizes, weights, most):
    """Share by weight, give back what is over a limit and share that again, until nothing is."""
    targets, left, full = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set()
    while left > 1e-9 and len(full) < len(sizes):
        total = sum(w for s, w in weights.items() if s not in full)
        for s in sizes:
            if s not in full:
                targets[s] += left * weights[s] / total
        left = 0.0
        for s in sizes:
            if targets[s] > most * sizes[s]:
                left += targets[s] - most * sizes[s]
                targets[s] = most * sizes[s]
                full.add(s)
    return targets


@pytest.mark.parametrize("seed", range(5))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {i: rng.choice([0, 1, 10, 1000, 50_000]) for i in range(12)}
    weights = {i: rng.randint(1, 5) for i in sizes}
    df = spark.createDataFrame([(i, sizes[i], weights[i]) for i in sizes], "source long, source_size long, weight long")
    found = {r.source: r.target for r in share_targets(df).collect()}
    assert found == pytest.approx(plain_targets(sizes, weights, 3), abs=1e-6)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(1)
    docs = [(i, rng.choice(["a", "b", "c", None]), rng.choice([0, 3, 40, 500, rng.randint(1, 900)]), "x") for i in range(3_000)]
    docs += [(5_000 + i, "small", 10, "x") for i in range(4)] + [(None, "a", None, "x"), docs[0], docs[0]]
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), (None, 0.5), ("small", 9.0)], "source string, weight double")
    df = spark.createDataFrame(docs, "doc_id long, source string, size long, Target string")
    rows = mix_sources(df, weights, preference=F.col("size") + 1).collect()
    assert len(rows) == len(docs)
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * (r.size or 0)
        target[r.source] = r.target
    assert taken["small"] == target["small"] == 120
    for source in ("a", "b", "c", None):
        assert abs(taken[source] - target[source]) <= 10
    again = mix_sources(df.repartition(5), weights, preference=F.col("size") + 1)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_chances_follow_the_preference(spark):
    docs = spark.range(8_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 6_000, "a").otherwise("b").alias("source"), F.lit(10).alias("size"), (F.col("id") % 3).alias("liking"))
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight long")
    mix = mix_sources(docs, weights, preference=F.col("liking")).where("source = 'a'")
    got = {r.liking: r.n for r in mix.groupBy("liking").agg(F.sum("copies").alias("n")).collect()}
    # 2,000 of 6,000 equally long documents: none of those without preference, and 1 to 2 of the others
    assert got[0] == 0 and got[1] + got[2] == 2_000 and abs(got[1] - 667) < 60


def test_empty_table_and_texts(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight long")
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(empty, weights).count() == 0
    no_words = spark.createDataFrame([(1, "a", 0), (2, "a", None)], "doc_id long, source string, size long")
    assert [(r.copies, r.target) for r in mix_sources(no_words, weights).collect()] == [(0, 0.0)] * 2
