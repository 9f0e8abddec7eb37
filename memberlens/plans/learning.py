"""Learned-model jobs: purchase propensity, signup fraud, account type, activity and spam
classifiers, member segmentation, and a chained pipeline applied to other tables.

Training inputs are persisted once around the iterative fits; every job keeps the member
key beside each prediction and returns the rows plus the metrics a report would print.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, StringIndexer, Tokenizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.features import (
    fit_category_indexer,
    fit_label_indexer,
    key_split,
    label_decoder,
    labeled_examples,
)
from memberlens.operators.models import (
    assign_to_centres,
    class_one_probability,
    classification_accuracy,
    forest_nodes,
    forest_summary,
    kmeans_centers,
    kmeans_fit,
    logreg_fit,
    logreg_refit,
    logreg_terms,
    mlp_fit,
    require_two_classes,
    score_rows,
)
from memberlens.operators.relational import null_to_zero, repartition_cached
from memberlens.plans.reports import ACCOUNT_FEATURES, account_feature_join
from memberlens.session import checkpoint_dir
from memberlens.sources.jdbc import write_jdbc_create
from memberlens.sources.tables import read_table

# Profile and behaviour features of the purchase model, in vector order.
PURCHASE_FEATURES = ["age", "ethnic", "access_request", "add_favourite", "wink", "profile_views_before_purchase"]

# Signup and behaviour features of the new-signup model, in vector order.
SIGNUP_FEATURES = [
    "relationship", "age", "limits", "signup_device", "valid_email", "race", "traffic_source",
    "price_parity", "public_pics", "private_pics", "profile_complete", "total_login",
    "females_been_viewed", "viewed_by_females", "winks_send", "winks_received", "favourites_add",
    "favourites_received", "private_key_request", "ghost_msg",
]
SIGNUP_TEXT_FEATURES = ["limits", "signup_device", "race", "traffic_source", "price_parity"]

# Fraud-screening features of a signup check, in vector order.
FRAUD_FEATURES = [
    "country", "gender", "seeking", "age", "ethnic", "vids", "vid_linked_fraud", "ips",
    "ip_linked_fraud", "emails", "email_linked_fraud", "is_fraud_domain", "is_same",
]


# Activity features of the purchase-label classifier, in vector order.
# Rows of a partition that the network is fit on. It reads them up to a hundred times, and a pass over
# fewer takes less time than it takes to start a task.
NETWORK_ROWS = 50_000

ACTIVITY_MODEL_FEATURES = ["total_login", "total_login_days", "activehours"]

# The 21 activity features members are segmented on, in vector order.
SEGMENT_FEATURES = [
    "days_to_lastlogin", "weeks_to_lastlogin", "max_distinct_chat_contacts_hourly",
    "hour_to_max_chat_contacts", "fraud_status", "email_action", "total_chat_days", "total_chat",
    "max_chat_per_receiver", "mean_chat", "total_msg_days", "total_msg", "max_msg_per_receiver",
    "mean_msg", "sd_msg", "max_msg", "total_login_days", "total_login", "mean_login", "sd_login",
    "max_login",
]

# Column types of the activity export, for reading it from CSV without inference.
ACTIVITY_EXPORT_SCHEMA = (
    "pnum BIGINT, days_to_lastlogin INT, weeks_to_lastlogin INT, max_distinct_chat_contacts_hourly INT, "
    "hour_to_max_chat_contacts INT, fraud_status INT, email_action INT, total_chat_days INT, total_chat INT, "
    "max_chat_per_receiver DOUBLE, mean_chat DOUBLE, total_msg_days INT, total_msg INT, "
    "max_msg_per_receiver DOUBLE, mean_msg DOUBLE, sd_msg DOUBLE, max_msg INT, total_login_days INT, "
    "total_login INT, mean_login DOUBLE, sd_login DOUBLE, max_login INT, activehours INT, "
    "access_request INT, add_favourite INT, wink INT, profile_views_before_purchase INT, public_pics INT, "
    "private_pics INT, females_been_viewed INT, viewed_by_females INT, winks_send INT, winks_received INT, "
    "favourites_add INT, favourites_received INT, private_key_request INT, ghost_msg INT"
)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _metric(df: DataFrame) -> dict:
    row = df.head()
    return row.asDict() if row else {}


# --- purchase propensity ---------------------------------------------------------------------


@dataclass
class ForestJob:
    """Decoded predictions for every example, the fitted chain, its training rows and the
    test metrics (n, accuracy, test_error)."""

    rows: DataFrame
    model: PipelineModel
    train: DataFrame
    metrics: dict = field(default_factory=dict)

    @property
    def forest(self):
        """The fitted random forest inside the chain."""
        return self.model.stages[2]


def purchase_examples(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Labelled members joined to their activity rows (one example per activity row), with
    a ``features`` vector of :data:`PURCHASE_FEATURES`; unknown features count as 0."""
    m = members.where(F.col("paid").isNotNull()).select("pnum", "age", "ethnic", F.col("paid").cast("double").alias("label"))
    a = activity.select("pnum", "access_request", "add_favourite", "wink", "profile_views_before_purchase")
    joined = null_to_zero(m.join(a, "pnum"), PURCHASE_FEATURES)
    cast = joined.select("pnum", "label", *[F.col(c).cast("double").alias(c) for c in PURCHASE_FEATURES])
    return VectorAssembler(inputCols=PURCHASE_FEATURES, outputCol="features").transform(cast)


def purchase_propensity(members: DataFrame, activity: DataFrame, trees: int = 10, seed: int = 11) -> ForestJob:
    """Indexers fit on all examples, an 80/20 split by member, a random forest fit on the
    80% part; every example gets its decoded prediction, and the test error is reported."""
    checkpoint_dir(members.sparkSession)
    examples = repartition_cached(purchase_examples(members, activity))
    label_model = fit_label_indexer(examples.withColumn("label_text", F.col("label").cast("string")), "label_text")
    feature_model = fit_category_indexer(examples, "features", "indexed", 4)
    split = key_split(examples, "pnum", (0.8, 0.2), seed)
    train = split.where(F.col("part") == "train").withColumn("label_text", F.col("label").cast("string"))
    forest = forest_fit_estimator(trees)
    pipeline = Pipeline(stages=[label_model, feature_model, forest, label_decoder(label_model, "prediction", "predicted_label")])
    model = pipeline.fit(train)
    scored = model.transform(split.withColumn("label_text", F.col("label").cast("string")))
    rows = scored.select("pnum", "label", (F.col("part") == "test").alias("is_test"), "predicted_label")
    test = rows.where("is_test").select("label", F.col("predicted_label").cast("double").alias("prediction"))
    metrics = _metric(classification_accuracy(test))
    return ForestJob(rows, model, train, metrics)


def forest_fit_estimator(trees: int, depth: int = 5, bins: int = 32, seed: int = 7) -> RandomForestClassifier:
    """Random forest over the indexed label and the category-indexed feature vector.

    Each row's current node is cached between levels (and checkpointed to the shared
    folder every 10 levels), so the growing trees are not shipped to executors on every
    pass - with thousands of trees that shipping dominates the fit.
    """
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=bins, seed=seed, labelCol="label_index", featuresCol="indexed",
        cacheNodeIds=True, checkpointInterval=10,
    )


def purchase_propensity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded purchase predictions for every labelled member's activity rows, with the test flag."""
    return purchase_propensity(_t(spark, tables_dir, "members"), _t(spark, tables_dir, "activity_summary")).rows


def forest_fit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trees of the purchase forest: ``(tree_id, nodes, depth)``."""
    job = purchase_propensity(_t(spark, tables_dir, "members"), _t(spark, tables_dir, "activity_summary"))
    return spark.createDataFrame(forest_summary(job.forest), "tree_id int, nodes int, depth int")


def forest_nodes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split and leaf of the purchase forest."""
    job = purchase_propensity(_t(spark, tables_dir, "members"), _t(spark, tables_dir, "activity_summary"))
    return forest_nodes(spark, job.forest)


# --- new signups -----------------------------------------------------------------------------


def signup_examples(members: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per member: signup attributes and activity (repeated exports of a member are
    combined by taking each feature's largest value; members without activity get zeros)."""
    activity_cols = [c for c in SIGNUP_FEATURES if c in activity.columns and c not in members.columns]
    per_member = activity.groupBy("pnum").agg(*[F.max(c).alias(c) for c in activity_cols])
    member_cols = [c for c in SIGNUP_FEATURES if c in members.columns]
    joined = members.select("pnum", "paid", *member_cols).join(per_member, "pnum", "left")
    numeric = [c for c in SIGNUP_FEATURES if c not in SIGNUP_TEXT_FEATURES]
    return null_to_zero(joined, numeric)


def score_new_signups(members: DataFrame, activity: DataFrame, trees: int = 2000, seed: int = 7) -> DataFrame:
    """Predict purchase for members without a label.

    Text features are indexed over training and new rows together (a category first seen
    among new members still gets an index), slots with at most 20 values become categorical,
    the label indexer sees training rows only, and the forest is fit on training rows only.
    """
    checkpoint_dir(members.sparkSession)
    examples = signup_examples(members, activity)
    both = examples.withColumn("label_text", F.col("paid").cast("double").cast("string")).checkpoint()
    training = both.where(F.col("paid").isNotNull())
    text_indexers = StringIndexer(
        inputCols=SIGNUP_TEXT_FEATURES, outputCols=[f"{c}_index" for c in SIGNUP_TEXT_FEATURES], handleInvalid="keep"
    ).fit(both)
    slots = [f"{c}_index" if c in SIGNUP_TEXT_FEATURES else c for c in SIGNUP_FEATURES]
    assembler = VectorAssembler(inputCols=slots, outputCol="features")
    vectors = assembler.transform(text_indexers.transform(both))
    feature_model = fit_category_indexer(vectors, "features", "indexed", 20)
    featurize = PipelineModel(stages=[text_indexers, assembler, feature_model])
    label_model = fit_label_indexer(training, "label_text")
    train_rows = repartition_cached(
        label_model.transform(featurize.transform(training))
    )
    forest = forest_fit_estimator(trees, seed=seed).fit(train_rows)
    train_rows.unpersist()
    decoder = label_decoder(label_model, "prediction", "predicted_paid")
    scored = decoder.transform(forest.transform(featurize.transform(both.where(F.col("paid").isNull()))))
    return scored.select("pnum", "predicted_paid")


# --- signup fraud ----------------------------------------------------------------------------


@dataclass
class FraudJob:
    """Predictions for every signup check and accuracy on the held-out reviewed checks."""

    rows: DataFrame
    metrics: dict


def fraud_examples(checks: DataFrame) -> DataFrame:
    """Signup checks as (pnum, checked_at, label, features) with unknown features as 0."""
    filled = null_to_zero(checks.select("pnum", "checked_at", "is_fraud", *FRAUD_FEATURES), FRAUD_FEATURES)
    return labeled_examples(filled, "is_fraud", FRAUD_FEATURES, keep=["pnum", "checked_at"])


def signup_fraud(
    checks: DataFrame,
    seed: int = 1234,
    jdbc_url: str | None = None,
    jdbc_table: str | None = None,
    jdbc_options: dict[str, str] | None = None,
    write_partitions: int = 20,
) -> FraudJob:
    """Train the fraud network on 80% of the reviewed checks, score every check, optionally
    save ``(pnum, checked_at, label, prediction)`` as a new database table from
    ``write_partitions`` connections, and report accuracy on the held-out reviewed checks."""
    examples = fraud_examples(checks)
    split = key_split(examples, ["pnum", "checked_at"], (0.8, 0.2), seed)
    train = repartition_cached(split.where(F.col("label").isNotNull() & (F.col("part") == "train")), NETWORK_ROWS)
    model = mlp_fit(train, seed=seed)
    scored = model.transform(split).select("pnum", "checked_at", "label", "prediction", "part")
    rows = scored.drop("part")
    if jdbc_url and jdbc_table:
        write_jdbc_create(rows, jdbc_url, jdbc_table, jdbc_options, num_partitions=write_partitions)
    held_out = scored.where(F.col("label").isNotNull() & (F.col("part") == "test"))
    return FraudJob(rows, _metric(classification_accuracy(held_out)))


def mlp_fit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud network fit on every reviewed check: its layers and weight count."""
    examples = repartition_cached(
        fraud_examples(_t(spark, tables_dir, "signup_checks")).where(F.col("label").isNotNull()), NETWORK_ROWS
    )
    model = mlp_fit(examples)
    layers = [int(x) for x in model.getLayers()]
    return spark.createDataFrame([(layers, int(model.weights.size))], "layers array<int>, weights bigint")


# --- account type ----------------------------------------------------------------------------


def account_examples(members: DataFrame, chat_peaks: DataFrame, mail_actions: DataFrame, photo_counts: DataFrame) -> DataFrame:
    """Members joined to their zero-filled features as labelled account-type examples."""
    joined = account_feature_join(members, chat_peaks, mail_actions, photo_counts)
    return labeled_examples(joined, "is_host", ACCOUNT_FEATURES, keep=["pnum"])


# Settings that override the first fit of the account and activity models.
REFIT_OVERRIDES = {"maxIter": 30, "regParam": 0.1, "threshold": 0.55}


def account_type_classifier(members: DataFrame, chat_peaks: DataFrame, mail_actions: DataFrame, photo_counts: DataFrame, seed: int = 11) -> DataFrame:
    """Split the zero-filled account examples 90/10, fit logistic regression, refit with the
    overrides and score the 10% part: ``(pnum, label, probability, prediction)``."""
    examples = account_examples(members, chat_peaks, mail_actions, photo_counts)
    split = key_split(examples, "pnum", (0.9, 0.1), seed)
    train = repartition_cached(split.where(F.col("part") == "train"))
    logreg_fit(train)
    refit = logreg_refit(train, REFIT_OVERRIDES)
    scored = refit.transform(split.where(F.col("part") == "test"))
    return scored.select("pnum", "label", class_one_probability().alias("probability"), "prediction")


def account_type_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-type probabilities and predictions for the 10% test part of members."""
    t = lambda n: _t(spark, tables_dir, n)
    return account_type_classifier(t("members"), t("chat_peaks"), t("mail_actions"), t("photo_counts"))


def logreg_fit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of logistic regression on all account examples, then the intercept."""
    t = lambda n: _t(spark, tables_dir, n)
    examples = repartition_cached(
        account_examples(t("members"), t("chat_peaks"), t("mail_actions"), t("photo_counts"))
    )
    model = logreg_fit(examples)
    return spark.createDataFrame(logreg_terms(model, ACCOUNT_FEATURES), "term string, coefficient double")


def logreg_refit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit with overrides (and a renamed probability column) and score the same rows."""
    t = lambda n: _t(spark, tables_dir, n)
    examples = repartition_cached(
        account_examples(t("members"), t("chat_peaks"), t("mail_actions"), t("photo_counts"))
    )
    model = logreg_refit(examples, {**REFIT_OVERRIDES, "probabilityCol": "my_probability"})
    scored = model.transform(examples)
    return scored.select("pnum", "label", class_one_probability("my_probability").alias("my_probability"), "prediction")


# --- activity classifier ---------------------------------------------------------------------


@dataclass
class ActivityJob:
    """The fitted activity model and the examples it was fit on and scores."""

    model: object
    examples: DataFrame


def activity_model(activity: DataFrame, members: DataFrame) -> ActivityJob:
    """Fit logistic regression on three activity features of members with a purchase label.

    Activity rows with unknown active hours are dropped at the scan; activity rows of no
    member are left out by the join; unknown login counts count as no logins.
    """
    act = activity.where(F.col("activehours").isNotNull()).select("pnum", *ACTIVITY_MODEL_FEATURES)
    joined = null_to_zero(act.join(members.select("pnum", "paid"), "pnum"), ACTIVITY_MODEL_FEATURES)
    examples = repartition_cached(
        labeled_examples(joined, "paid", ACTIVITY_MODEL_FEATURES, keep=["pnum"])
    )
    train = examples.where(F.col("label").isNotNull())
    return ActivityJob(logreg_fit(train), examples)


def activity_classifier(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Score the activity rows of members without a purchase label."""
    job = activity_model(activity, members)
    scored = job.model.transform(job.examples.where(F.col("label").isNull()))
    return scored.select("pnum", class_one_probability().alias("probability"), "prediction")


def activity_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase probabilities for the activity rows of members without a label."""
    return activity_classifier(_t(spark, tables_dir, "activity_summary"), _t(spark, tables_dir, "members"))


def score_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the activity model to every usable activity row, keeping the key."""
    job = activity_model(_t(spark, tables_dir, "activity_summary"), _t(spark, tables_dir, "members"))
    return score_rows(job.model, job.examples, ["pnum"])


# --- segmentation ----------------------------------------------------------------------------


def segment_points(activity: DataFrame) -> DataFrame:
    """One point per activity row: the 21 segment features, null counted as 0."""
    filled = activity.select("pnum", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES])
    return VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features").transform(filled)


@dataclass
class SegmentJob:
    """Members per cluster for every k, and each k's cluster centres."""

    rows: DataFrame
    centres: dict


def segment_users(activity: DataFrame, ks: Sequence[int] = (2,), seed: int = 1) -> SegmentJob:
    """For each k, k-means (at most 20 iterations) on one persisted input; members per cluster.

    With fewer distinct points than k, the clusters left over have no members and no centre.
    """
    spark = activity.sparkSession
    points = repartition_cached(segment_points(activity))
    parts, centres = [], {}
    distinct = [r["features"] for r in points.select("features").distinct().limit(max([2, *ks])).collect()]
    for k in ks:
        if len(distinct) > 1:
            model = kmeans_fit(points, min(k, len(distinct)), 20, seed)
            centres[k] = [list(map(float, c)) for c in model.clusterCenters()]
            placed = model.transform(points)
        else:
            centres[k] = [list(map(float, c)) for c in distinct]
            placed = points.withColumn("cluster_id", F.lit(0))
        ids = spark.createDataFrame([(int(k), i) for i in range(k)], "k int, cluster_id int")
        counts = placed.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
        parts.append(ids.join(F.broadcast(counts), "cluster_id", "left").select(
            "k", "cluster_id", F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members")
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return SegmentJob(rows, centres)


def kmeans_centers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres of k-means with k = 2: one row per cluster and feature."""
    points = repartition_cached(segment_points(_t(spark, tables_dir, "activity_summary")))
    model = kmeans_fit(points, 2, 20)
    return spark.createDataFrame(kmeans_centers(model, SEGMENT_FEATURES), "cluster_id int, feature string, value double")


def kmeans_assign(activity: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Each activity row's nearest centre (ties to the lower id)."""
    points = activity.select("pnum", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES])
    return assign_to_centres(points, SEGMENT_FEATURES, centres).select("pnum", "cluster_id")


def kmeans_assign_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment to two given centres: all zeros, and the per-feature mean of all points."""
    activity = _t(spark, tables_dir, "activity_summary")
    means = activity.agg(*[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in SEGMENT_FEATURES]).head()
    mean_centre = [float(means[c] or 0.0) for c in SEGMENT_FEATURES]
    return kmeans_assign(activity, [[0.0] * len(SEGMENT_FEATURES), mean_centre])


KMEANS_ASSIGN_SQL = (
    "WITH p AS (SELECT pnum, "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0) AS {c}" for c in SEGMENT_FEATURES)
    + " FROM activity_summary),\nm AS (SELECT "
    + ", ".join(f"avg({c}) AS {c}" for c in SEGMENT_FEATURES)
    + " FROM p)\nSELECT pnum, CASE WHEN ("
    + " + ".join(f"(p.{c} - m.{c}) * (p.{c} - m.{c})" for c in SEGMENT_FEATURES)
    + ") < ("
    + " + ".join(f"p.{c} * p.{c}" for c in SEGMENT_FEATURES)
    + ") THEN 1 ELSE 0 END AS cluster_id FROM p, m"
)


# --- spam text classifier --------------------------------------------------------------------


def spam_pipeline(num_features: int = 1000) -> Pipeline:
    """Tokenizer, hashed term counts and logistic regression as one chained model."""
    return Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(maxIter=10, regParam=0.01, family="binomial"),
    ])


def spam_text_classifier(messages: DataFrame) -> DataFrame:
    """Learn spam from labelled messages and score the unlabelled ones."""
    prepared = messages.select("msg_id", F.coalesce(F.col("message"), F.lit("")).alias("text"), F.col("spam").cast("double").alias("label"))
    train = repartition_cached(prepared.where(F.col("label").isNotNull()))
    require_two_classes(train)
    model = spam_pipeline().fit(train)
    scored = model.transform(prepared.where(F.col("label").isNull()))
    return scored.select("msg_id", class_one_probability().alias("probability"), "prediction")


def spam_text_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spam probabilities and predictions for unlabelled messages."""
    return spam_text_classifier(_t(spark, tables_dir, "messages"))


# --- chained model applied to other tables ---------------------------------------------------


def chained_model_fit(members: DataFrame, activity: DataFrame, messages: DataFrame) -> DataFrame:
    """Fit one chained model (device indexer, feature assembler, logistic regression) on
    labelled members with their activity and message counts, then apply the fitted chain
    unchanged to the members still awaiting a label."""
    sent = messages.groupBy("pnum").agg(F.count(F.lit(1)).alias("messages_sent"))
    logins = activity.groupBy("pnum").agg(F.max("total_login").alias("total_login"), F.max("activehours").alias("activehours"))
    table = (
        members.select("pnum", "paid", "age", "signup_device")
        .join(logins, "pnum", "left")
        .join(sent, "pnum", "left")
    )
    table = null_to_zero(table, ["age", "total_login", "activehours", "messages_sent"])
    table = table.withColumn("label", F.col("paid").cast("double"))
    numeric = ["age", "total_login", "activehours", "messages_sent"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="signup_device", outputCol="device_index", handleInvalid="keep"),
        VectorAssembler(inputCols=["device_index", *numeric], outputCol="features"),
        LogisticRegression(maxIter=10, regParam=0.01, family="binomial"),
    ])
    train = repartition_cached(table.where(F.col("label").isNotNull()))
    require_two_classes(train)
    model = pipeline.fit(train)
    scored = model.transform(table.where(F.col("label").isNull()))
    return scored.select("pnum", class_one_probability().alias("probability"), "prediction")


def chained_model_fit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase probabilities from one chained model fit on labelled members and applied to the rest."""
    t = lambda n: _t(spark, tables_dir, n)
    return chained_model_fit(t("members"), t("activity_summary"), t("messages"))


# --- accuracy --------------------------------------------------------------------------------


def classification_accuracy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the fraud-domain flag taken as a prediction of reviewed fraud."""
    checks = _t(spark, tables_dir, "signup_checks")
    preds = checks.select(F.col("is_fraud").cast("double").alias("label"), F.col("is_fraud_domain").cast("double").alias("prediction"))
    return classification_accuracy(preds)


CLASSIFICATION_ACCURACY_SQL = """
SELECT count(*) AS n,
       avg(CASE WHEN CAST(is_fraud_domain AS DOUBLE) = CAST(is_fraud AS DOUBLE) THEN 1.0 ELSE 0.0 END) AS accuracy,
       1.0 - avg(CASE WHEN CAST(is_fraud_domain AS DOUBLE) = CAST(is_fraud AS DOUBLE) THEN 1.0 ELSE 0.0 END) AS test_error
FROM signup_checks WHERE is_fraud IS NOT NULL
"""
