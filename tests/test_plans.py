import pytest

from memberlens.plans import features, reports, statistics

QUERIES = [
    reports.payer_rollup_query, reports.high_value_payers_query, reports.referrer_counts_query,
    reports.top_referrers_query, reports.approx_top_referrers_query,
    reports.distinct_contacts_per_member_query, reports.approx_distinct_contacts_query,
    reports.account_feature_join_query, reports.referrer_host_counts_query, reports.visit_sessions_query,
    statistics.activity_column_stats_query, statistics.activity_correlation_matrix_query,
    statistics.payment_value_positions_query,
    
    
    features.labeled_examples_query, features.train_test_split_query,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_data_sized_single_partition(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only rows already reduced to one per map task may gather into one task: the
            # partial results of a global aggregate, or the per-partition offsets table
            below = lines[i + 1]
            partial_global = "Aggregate(keys=[]" in below and "partial_" in below
            assert partial_global or "keys=[_part" in below, below[:200]


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reports.activity_not_null_query(spark, sf001))
    assert "PushedFilters: [IsNotNull(activehours)]" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "mean_chat" not in scan and "activehours" in scan


def test_top_k_is_not_a_global_sort(spark, sf001):
    plan = _plan(reports.top_referrers_query(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "Exchange rangepartitioning" not in plan


def test_sessions_never_window_by_member(spark, sf001):
    plan = _plan(reports.visit_sessions_query(spark, sf001))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    # the only window is over the one-row-per-partition offsets of the ranking
    assert windows and all("windowspecdefinition(_part" in line for line in windows)
