import random

import pytest
from pyspark.sql import functions as F

from memberlens.llm import vector_search
from memberlens.llm.vector_search import top_k_search


def all_pairs(rows, k):
    out = []
    for q, a in rows:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 1000, 10**9])
def test_same_as_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(vector_search, "SHARD", 60)  # several shards from few rows
    rng = random.Random(largest)
    rows = [(i, [rng.randint(-largest, largest) for _ in range(6)]) for i in range(300)]
    rows += [(i, [largest] * 6) for i in range(300, 420)] + [(420, [1, 2]), (425, [])]
    odd = [(None, [1] * 6), (1000, None), (1005, [1, None, 3, 4, 5, 6]), rows[0], rows[7]]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<long>, score int").repartition(5)
    found = top_k_search(df, F.col("vec_id") % 5 == 0, k=4).collect()
    assert sorted(map(tuple, found)) == all_pairs(rows, 4)


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2]), (2, [2])], "vec_id long, embedding array<long>")
    assert [tuple(r) for r in top_k_search(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert top_k_search(df.limit(0), F.col("vec_id") == 0).count() == 0
