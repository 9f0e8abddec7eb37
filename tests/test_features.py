import math

import pytest

from memberlens.operators.features import assemble_features, key_split
from memberlens.plans import features
from tests.oracle import assert_same_rows

SQL_QUERIES = [
    (features.assemble_activity_query, features.ASSEMBLE_FEATURES_SQL),
    (features.labeled_examples_query, features.LABELED_EXAMPLES_SQL),
    (features.index_labels_query, features.INDEX_LABELS_SQL),
    (features.index_categorical_query, features.INDEX_CATEGORICAL_SQL),
    (features.decode_labels_query, features.DECODE_LABELS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_QUERIES, ids=[q.__name__ for q, _ in SQL_QUERIES])
def test_features_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", SQL_QUERIES[1:], ids=[q.__name__ for q, _ in SQL_QUERIES[1:]])
def test_features_match_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_assemble_names_null_column(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 3.0)], "pnum long, a double, b double")
    with pytest.raises(ValueError, match="column b"):
        assemble_features(df, ["a", "b"], keep=["pnum"])


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_split_is_disjoint_complete_and_stable(spark, request, which):
    members = spark.read.parquet(f"{request.getfixturevalue(which)}/members.parquet").select("pnum")
    a = {r.pnum: r.part for r in key_split(members, "pnum").collect()}
    b = {r.pnum: r.part for r in key_split(members.repartition(7), "pnum").collect()}
    assert a == b
    n = len(a)
    assert n == members.count()
    share = sum(p == "test" for p in a.values()) / n
    assert abs(share - 0.1) <= 0.01 + 3 * math.sqrt(0.09 / n)
    assert set(a.values()) == {"train", "test"}


def test_decoding_an_unknown_index_fails(spark):
    from memberlens.operators.features import fit_label_indexer, label_decoder

    # made-up device labels for the test
    df = spark.createDataFrame([("web",), ("ios",), ("web",)], "device string")
    model = fit_label_indexer(df, "device")
    decoder = label_decoder(model, "label_index", "decoded")
    ok = decoder.transform(model.transform(df)).select("device", "decoded").collect()
    assert all(r.device == r.decoded for r in ok)
    bad = spark.createDataFrame([(5.0,)], "label_index double")
    with pytest.raises(Exception):
        decoder.transform(bad).collect()
