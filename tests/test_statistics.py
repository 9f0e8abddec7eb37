import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from memberlens.operators.ranking import RankSelector, row_index
from memberlens.operators.stats import approx_percentiles, correlation_matrix, percentile_exclusive
from memberlens.plans import statistics as stats
from tests.oracle import assert_same_rows

SQL_QUERIES = [
    (stats.activity_column_stats_query, stats.ACTIVITY_COLUMN_STATS_SQL),
    (stats.activity_correlation_matrix_query, stats.ACTIVITY_CORRELATION_MATRIX_SQL),
    (stats.payment_percentiles_query, stats.PAYMENT_PERCENTILES_SQL),
    (stats.payer_total_percentiles_query, stats.PAYER_TOTAL_PERCENTILES_SQL),
    (stats.payment_value_positions_query, stats.PAYMENT_VALUE_POSITIONS_SQL),
    (stats.payment_rank_lookup_query, stats.PAYMENT_RANK_LOOKUP_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_QUERIES, ids=[q.__name__ for q, _ in SQL_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_statistics_match_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)


def test_percentile_worked_example(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 11)], "v double")
    got = {r.tile: r.value for r in percentile_exclusive(df, "v").collect()}
    assert got == {0.0: 1.0, 5.0: 1.0, 25.0: 2.75, 50.0: 5.5, 90.0: 9.9, 95.0: 10.0, 100.0: 10.0}


def test_percentile_one_and_no_values(spark):
    one = spark.createDataFrame([(7.0,), (None,)], "v double")
    assert {r.value for r in percentile_exclusive(one, "v").collect()} == {7.0}
    none = spark.createDataFrame([(None,)], "v double")
    rows = percentile_exclusive(none, "v").collect()
    assert len(rows) == 7 and all(r.value is None and r.n == 0 for r in rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=60))
def test_percentile_matches_numpy_weibull(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = {r.tile: r.value for r in percentile_exclusive(df, "v").collect()}
    for tile, value in got.items():
        want = np.percentile(np.array(values, dtype=float), tile, method="weibull")
        assert value == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_row_index_is_independent_of_partitioning(spark, parts):
    values = [float(v % 17) for v in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "value double").repartition(parts)
    rows = row_index(df, ["value"], num_partitions=parts).collect()
    assert sorted(r.position for r in rows) == list(range(200))
    assert [r.value for r in sorted(rows, key=lambda r: r.position)] == sorted(values)


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_approx_percentiles_rank_error(spark, request, which):
    payments = spark.read.parquet(f"{request.getfixturevalue(which)}/payments.parquet")
    values = sorted(r.paid for r in payments.where("paid is not null").collect())
    n = len(values)
    rows = approx_percentiles(payments, "paid").orderBy("tile").collect()
    assert [r.tile for r in rows] == [5.0, 25.0, 50.0, 90.0, 95.0]
    prev = -float("inf")
    for r in rows:
        assert r.value in values
        smaller = sum(v < r.value for v in values)
        not_larger = sum(v <= r.value for v in values)
        assert smaller <= r.tile / 100 * n + 0.01 * n
        assert not_larger >= r.tile / 100 * n - 0.01 * n
        assert r.value >= prev
        prev = r.value


def test_approx_percentiles_empty(spark):
    df = spark.createDataFrame([(None,)], "paid double")
    assert all(r.value is None for r in approx_percentiles(df, "paid").collect())


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.1), (2.0, 4.0, 0.1), (3.0, 7.0, 0.1)] * 7, "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "b")] == pytest.approx(got[("b", "a")])
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_rank_selector_with_a_hot_value(spark):
    # a third of all rows share one value; few buckets force it to dominate one bucket
    values = [float(i) for i in range(2000)] + [777.5] * 1000 + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    ordered = sorted(v for v in values if v is not None)
    positions = [0, 1, 776, 777, 778, 1500, 1777, 1778, 2999]
    got = {r.position: r.value for r in RankSelector(df, "v", buckets=10).values_at(positions + [5000]).collect()}
    assert got == {p: ordered[p] for p in positions}


@pytest.mark.parametrize("buckets", [2, 50])
def test_rank_selector_splits_large_ranges_again(spark, buckets):
    rng = np.random.default_rng(buckets)
    inf = float("inf")
    values = [*rng.lognormal(0, 8, 3000).tolist(), *[0.1] * 2000, *[1e9] * 2000, 5e-324, 0.0, -1e300, inf, inf, -inf]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    positions = [0, 1, 2, 3, 1500, 2499, 3500, len(values) - 3, len(values) - 1]
    with RankSelector(df, "v", buckets) as selector:
        got = {r.position: r.value for r in selector.values_at(positions).collect()}
        assert selector.values.is_cached
    assert got == {p: sorted(values)[p] for p in positions}
    assert not selector.values.is_cached


def test_correlation_accurate_for_large_means(spark):
    rows = [(1e9 + i, 1e9 + 2 * i + (i % 3), -5e8 - 0.5 * i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(4)
    got = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    want = np.corrcoef(np.array(rows).T)
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            assert got[(a, b)] == pytest.approx(want[i, j], abs=1e-9)
            assert got[(a, b)] == got[(b, a)]


def test_row_index_spreads_a_hot_value(spark):
    from memberlens.operators.ranking import row_index_with_counts

    values = [5.0] * 3000 + [float(i) for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "value double").repartition(4)
    indexed, counts = row_index_with_counts(df, ["value"], num_partitions=8)
    sizes = [r._rows for r in counts.collect()]
    assert max(sizes) <= 2 * len(values) / 8
    rows = sorted(indexed.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(values)))
    assert [r.value for r in rows] == sorted(values)


def test_rank_selector_orders_nan_last(spark):
    nan = float("nan")
    values = [3.0, nan, 1.0, 2.0, nan, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.position: r.value for r in RankSelector(df, "v", buckets=4).values_at(range(6)).collect()}
    assert [got[p] for p in range(4)] == [1.0, 2.0, 3.0, 5.0]
    assert all(v != v for v in (got[4], got[5]))


def test_rank_selector_with_mostly_nan(spark):
    nan = float("nan")
    values = [nan] * 50 + [4.0, 1.0, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.position: r.value for r in RankSelector(df, "v", buckets=4).values_at([0, 1, 2, 3, 52]).collect()}
    assert [got[0], got[1], got[2]] == [1.0, 3.0, 4.0]
    assert got[3] != got[3] and got[52] != got[52]
