import math

import pytest
from pyspark.sql import functions as F

from memberlens.operators.features import key_split
from memberlens.operators.models import assign_to_centres, classification_accuracy, kmeans_fit, logreg_fit
from memberlens.plans import learning
from tests.oracle import assert_same_rows


def test_accuracy_worked_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (1.0, 0.0), (0.0, 0.0), (None, 1.0), (0.0, None)], "label double, prediction double")
    (row,) = classification_accuracy(df).collect()
    assert row.n == 5 and row.accuracy == pytest.approx(0.4) and row.test_error == pytest.approx(0.6)
    empty = spark.createDataFrame([], "label double, prediction double")
    (row,) = classification_accuracy(empty).collect()
    assert row.n == 0 and row.accuracy is None


def test_single_class_training_is_refused(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1.0, Vectors.dense([1.0])), (1.0, Vectors.dense([2.0]))], ["label", "features"])
    with pytest.raises(ValueError, match="class"):
        logreg_fit(df)


def test_assign_to_centres_ties_go_low(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 2.0, 2.0)], "pnum long, a double, b double")
    got = {r.pnum: r.cluster_id for r in assign_to_centres(df, ["a", "b"], [[0.0, 0.0], [2.0, 2.0]]).collect()}
    assert got == {1: 0, 2: 0, 3: 1}


def test_account_classifier_laws(spark, sf001):
    rows = learning.account_type_classifier_query(spark, sf001).collect()
    examples = learning.account_examples(*[spark.read.parquet(f"{sf001}/{n}.parquet") for n in ["members", "chat_peaks", "mail_actions", "photo_counts"]]).count()
    assert 0.05 * examples <= len(rows) <= 0.15 * examples
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.55 else 0.0)


def test_refit_overrides_threshold_and_column(spark, sf001):
    rows = learning.logreg_refit_query(spark, sf001).collect()
    for r in rows:
        assert 0.0 <= r.my_probability <= 1.0
        assert r.prediction == (1.0 if r.my_probability > 0.55 else 0.0)


def test_score_rows_probabilities_sum_to_one(spark, sf001):
    rows = learning.score_rows_query(spark, sf001).collect()
    assert rows
    for r in rows:
        p0, p1 = r.probability
        assert abs(p0 + p1 - 1.0) <= 1e-9 and 0 <= p1 <= 1
        assert r.prediction == (1.0 if p1 > 0.5 else 0.0)


def test_forest_shape(spark, sf001):
    rows = learning.forest_fit_query(spark, sf001).collect()
    assert sorted(r.tree_id for r in rows) == list(range(10))
    for r in rows:
        assert r.depth <= 5 and r.nodes % 2 == 1 and r.nodes <= 63
    nodes = learning.forest_nodes_query(spark, sf001)
    per_tree = {r.tree_id: r.n for r in nodes.groupBy("tree_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_tree == {r.tree_id: r.nodes for r in rows}


def test_purchase_propensity_beats_majority_on_planted_signal(spark):
    # made-up members whose purchase is decided by the wink count
    members = spark.createDataFrame(
        [(i, 30, 1, float(i % 2)) for i in range(600)], "pnum long, age int, ethnic int, paid double"
    ).withColumn("paid", F.col("paid").cast("int"))
    activity = spark.createDataFrame(
        [(i, 0, 0, (i % 2) * 10 + (i % 3), 0) for i in range(600)],
        "pnum long, access_request int, add_favourite int, wink int, profile_views_before_purchase int",
    )
    job = learning.purchase_propensity(members, activity)
    rows = job.rows.collect()
    assert len(rows) == 600
    test = [r for r in rows if r.is_test]
    assert 0.1 * 600 <= len(test) <= 0.3 * 600
    acc = sum(float(r.predicted_label) == r.label for r in test) / len(test)
    assert acc >= 0.95
    assert job.metrics["test_error"] == pytest.approx(1 - acc)


def test_new_signups_one_prediction_each(spark, sf001):
    members = spark.read.parquet(f"{sf001}/members.parquet")
    activity = spark.read.parquet(f"{sf001}/activity_summary.parquet")
    rows = learning.score_new_signups(members, activity, trees=20).collect()
    new = {r.pnum for r in members.where("paid is null").collect()}
    assert sorted(r.pnum for r in rows) == sorted(new)
    assert {r.predicted_paid for r in rows} <= {"0.0", "1.0"}


def test_mlp_shape(spark, sf001):
    (row,) = learning.mlp_fit_query(spark, sf001).collect()
    assert list(row.layers) == [13, 10, 9, 8, 2] and row.weights == 337


def test_segments_cover_every_point(spark, sf001):
    activity = spark.read.parquet(f"{sf001}/activity_summary.parquet")
    job = learning.segment_users(activity, ks=(2, 3))
    rows = job.rows.collect()
    n = activity.count()
    for k in (2, 3):
        assert sum(r.members for r in rows if r.k == k) == n
    centres = job.centres[2]
    points = learning.segment_points(activity).select(*learning.SEGMENT_FEATURES).collect()
    for p in points[:50]:
        d = [sum((p[i] - c[i]) ** 2 for i in range(len(c))) for c in centres]
        assert min(d) <= d[0] and min(d) <= d[1]


def test_kmeans_centres_within_ranges(spark, sf001):
    rows = learning.kmeans_centers_query(spark, sf001).collect()
    assert len(rows) == 42
    points = learning.segment_points(spark.read.parquet(f"{sf001}/activity_summary.parquet"))
    bounds = points.agg(*[F.min(c).alias(f"lo_{c}") for c in learning.SEGMENT_FEATURES], *[F.max(c).alias(f"hi_{c}") for c in learning.SEGMENT_FEATURES]).head()
    for r in rows:
        assert bounds[f"lo_{r.feature}"] - 1e-9 <= r.value <= bounds[f"hi_{r.feature}"] + 1e-9


def test_spam_classifier_equal_text_equal_probability(spark, sf001):
    rows = learning.spam_text_classifier_query(spark, sf001).collect()
    messages = {r.msg_id: r.message for r in spark.read.parquet(f"{sf001}/messages.parquet").collect()}
    by_text = {}
    for r in rows:
        assert 0 <= r.probability <= 1 and r.prediction == (1.0 if r.probability > 0.5 else 0.0)
        key = (messages[r.msg_id] or "").lower()
        by_text.setdefault(key, set()).add(round(r.probability, 12))
    assert all(len(v) == 1 for v in by_text.values())


def test_activity_classifier_scores_every_unlabelled_row(spark, odd):
    activity = spark.read.parquet(f"{odd}/activity_summary.parquet")
    members = spark.read.parquet(f"{odd}/members.parquet")
    rows = learning.activity_classifier(activity, members).collect()
    expected = (
        activity.where("activehours is not null").join(members.where("paid is null").select("pnum"), "pnum").count()
    )
    assert len(rows) == expected
    assert all(0 <= r.probability <= 1 for r in rows)


def test_purchase_accuracy_law_at_scale(spark, sf01):
    job = learning.purchase_propensity(*[spark.read.parquet(f"{sf01}/{n}.parquet") for n in ["members", "activity_summary"]])
    test = job.rows.where("is_test").select("label", F.col("predicted_label").cast("double").alias("p")).collect()
    assert len(test) >= 1000
    acc = sum(r.label == r.p for r in test) / len(test)
    majority = max(sum(r.label == c for r in test) for c in (0.0, 1.0)) / len(test)
    assert acc >= majority - 0.02
    assert job.metrics["test_error"] == pytest.approx(1 - acc)


def test_fraud_accuracy_law_at_scale(spark, sf01):
    checks = spark.read.parquet(f"{sf01}/signup_checks.parquet")
    job = learning.signup_fraud(checks)
    assert job.rows.count() == checks.count()
    held = key_split(learning.fraud_examples(checks), ["pnum", "checked_at"], (0.8, 0.2), 1234)
    held = held.where("label is not null and part = 'test'")
    n = held.count()
    assert n >= 1000 and job.metrics["n"] == n
    assert job.metrics["accuracy"] >= held.where("label = 0").count() / n - 0.02


def test_kmeans_centres_are_means_of_their_points(spark, sf001):
    import numpy as np

    points = learning.segment_points(spark.read.parquet(f"{sf001}/activity_summary.parquet"))
    model = kmeans_fit(points, 2, 20)
    if model.summary.numIter < 20:
        x = np.array([r.features.toArray() for r in points.select("features").collect()])
        c = np.array(model.clusterCenters())
        nearest = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        for k in range(2):
            assert np.allclose(x[nearest == k].mean(0), c[k], rtol=1e-4, atol=1e-9)


def test_logreg_terms_are_finite(spark, sf001):
    rows = learning.logreg_fit_query(spark, sf001).collect()
    assert [r.term for r in rows] == [*learning.ACCOUNT_FEATURES, "intercept"]
    assert all(math.isfinite(r.coefficient) for r in rows)


@pytest.mark.parametrize(
    "query,sql",
    [
        (learning.kmeans_assign_query, learning.KMEANS_ASSIGN_SQL),
        (learning.classification_accuracy_query, learning.CLASSIFICATION_ACCURACY_SQL),
    ],
    ids=["kmeans_assign", "classification_accuracy"],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stated_model_queries_match_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)
