"""Model fitting, scoring and evaluation on ``pyspark.ml`` (all training is distributed)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans, KMeansModel, LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.session import checkpoint_dir, scratch_path


# --- checks and metrics ---------------------------------------------------------------------


def require_two_classes(df: DataFrame, label_col: str = "label") -> None:
    """Training on one class 'succeeds' with an infinite intercept; refuse it instead."""
    classes = df.agg(F.count_distinct(F.col(label_col)).alias("k"), F.count(F.lit(1)).alias("n")).head()
    if classes["k"] < 2:
        raise ValueError(f"training labels hold {classes['k']} class(es) over {classes['n']} rows; two are needed")


def classification_accuracy(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Share of rows with a known label whose prediction equals it, and the test error.

    A null prediction counts as wrong. No labelled rows: ``n`` is 0 and the rates are null.
    """
    known = df.where(F.col(label_col).isNotNull())
    hit = F.coalesce((F.col(label_col) == F.col(prediction_col)).cast("double"), F.lit(0.0))
    out = known.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
    return out.select("n", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error"))


def class_one_probability(probability_col: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return F.element_at(vector_to_array(probability_col), 2)


# --- logistic regression --------------------------------------------------------------------


def logreg_fit(df: DataFrame, max_iter: int = 10, reg: float = 0.01, features_col: str = "features", label_col: str = "label") -> LogisticRegressionModel:
    """Regularized binary logistic regression with an intercept."""
    require_two_classes(df, label_col)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, featuresCol=features_col, labelCol=label_col, family="binomial")
    return lr.fit(df)


def logreg_refit(df: DataFrame, overrides: Mapping[str, object], max_iter: int = 10, reg: float = 0.01) -> LogisticRegressionModel:
    """Refit from the base settings with ``overrides`` (parameter name to value); a later
    value for the same parameter wins."""
    require_two_classes(df)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, family="binomial")
    params = {lr.getParam(name): value for name, value in overrides.items()}
    return lr.fit(df, params)


def logreg_terms(model: LogisticRegressionModel, feature_names: Sequence[str]) -> list[tuple[str, float]]:
    """Coefficient of each feature, then the intercept."""
    coefs = model.coefficients.toArray().tolist()
    return list(zip(feature_names, coefs)) + [("intercept", float(model.intercept))]


def score_rows(model, df: DataFrame, keep: Sequence[str], probability_col: str = "probability") -> DataFrame:
    """Apply a fitted binary classifier: both class probabilities and the predicted class."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array(probability_col).alias(probability_col), "prediction")


# --- forests, networks ----------------------------------------------------------------------


def forest_summary(model: RandomForestClassificationModel) -> list[tuple[int, int, int]]:
    """``(tree_id, nodes, depth)`` per tree."""
    return [(i, t.numNodes, t.depth) for i, t in enumerate(model.trees)]


def forest_nodes(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """Every split and leaf of a fitted forest as a table.

    The model is saved under the shared checkpoint folder and its node data read back as
    Parquet, so the table is built by Spark rather than by walking trees on the driver.
    """
    path = scratch_path(spark, "forest-model")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    n = F.col("nodeData")
    return nodes.select(
        F.col("treeID").alias("tree_id"),
        n["id"].alias("node_id"),
        (n["leftChild"] < 0).alias("is_leaf"),
        n["prediction"].alias("prediction"),
        n["impurity"].alias("impurity"),
        F.when(n["leftChild"] >= 0, n["gain"]).alias("gain"),
        F.when(n["leftChild"] >= 0, n["split"]["featureIndex"]).alias("feature_index"),
        F.when((n["leftChild"] >= 0) & (n["split"]["numCategories"] < 0), F.element_at(n["split"]["leftCategoriesOrThreshold"], 1)).alias("threshold"),
        F.when((n["leftChild"] >= 0) & (n["split"]["numCategories"] >= 0), n["split"]["leftCategoriesOrThreshold"]).alias("left_categories"),
        F.when(n["leftChild"] >= 0, n["leftChild"]).alias("left_child"),
        F.when(n["leftChild"] >= 0, n["rightChild"]).alias("right_child"),
    )


def mlp_fit(df: DataFrame, hidden: Sequence[int] = (10, 9, 8), classes: int = 2, block: int = 128, seed: int = 1234, max_iter: int = 100, features_col: str = "features", label_col: str = "label") -> MultilayerPerceptronClassificationModel:
    """Feed-forward classifier; the input width is taken from the data."""
    width = df.select(features_col).head()[0].size
    layers = [width, *hidden, classes]
    mlp = MultilayerPerceptronClassifier(layers=layers, blockSize=block, seed=seed, maxIter=max_iter, featuresCol=features_col, labelCol=label_col)
    return mlp.fit(df)


# --- clustering -----------------------------------------------------------------------------


def kmeans_fit(df: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 1, features_col: str = "features") -> KMeansModel:
    """k-means with Euclidean distance on unscaled features."""
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features_col, predictionCol="cluster_id").fit(df)


def kmeans_centers(model: KMeansModel, feature_names: Sequence[str]) -> list[tuple[int, str, float]]:
    """``(cluster_id, feature, value)`` for every centre coordinate."""
    return [(i, name, float(v)) for i, c in enumerate(model.clusterCenters()) for name, v in zip(feature_names, c)]


def assign_to_centres(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]], out_col: str = "cluster_id") -> DataFrame:
    """Nearest of the given centres by Euclidean distance; an exact tie goes to the lower id.

    Distances are plain column arithmetic, so assignment is a projection in the JVM with
    no shuffle.
    """
    dists = [
        sum(((F.col(c).cast("double") - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)), F.lit(0.0))
        for centre in centres
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return df.withColumn(out_col, best.cast("int"))


# --- topic models ---------------------------------------------------------------------------


def lda_fit(df: DataFrame, k: int = 10, max_iter: int = 10, optimizer: str = "online", seed: int = 1, features_col: str = "features") -> LDAModel:
    """Latent Dirichlet allocation; ``optimizer`` is ``online`` or ``em``. The EM optimizer
    checkpoints its graph to the shared checkpoint folder every few iterations."""
    lda = LDA(k=k, maxIter=max_iter, optimizer=optimizer, seed=seed, featuresCol=features_col, checkpointInterval=5)
    return lda.fit(df)


def lda_doc_topics(model: LDAModel, df: DataFrame, keep: Sequence[str], out_col: str = "topic_mixture") -> DataFrame:
    """Each document's topic mixture as an array summing to 1.

    A document with no counted terms carries no evidence, so its mixture is the model's
    prior mean (the normalized document concentration) instead of the all-zero vector the
    transform returns for it.
    """
    alpha = model.estimatedDocConcentration().toArray()
    prior = F.array(*[F.lit(float(a / alpha.sum())) for a in alpha])
    mix = vector_to_array("topicDistribution")
    total = F.aggregate(mix, F.lit(0.0), lambda acc, x: acc + x)
    scored = model.transform(df)
    return scored.select(*keep, F.when(total > 0, mix).otherwise(prior).alias(out_col))


def lda_topic_terms(model: LDAModel, top: int) -> DataFrame:
    """``(topic, rank, term_index, weight)``: the ``top`` highest-weighted terms of each topic,
    weights normalized per topic."""
    topics = model.describeTopics(top)
    return topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"),
    ).select(
        "topic",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("tw.termIndices").cast("int").alias("term_index"),
        F.col("tw.termWeights").alias("weight"),
    )


def lda_term_weights(spark: SparkSession, model: LDAModel) -> DataFrame:
    """``(topic, term_index, weight)`` for all terms, weights normalized per topic.

    The model is saved under the shared checkpoint folder and its weights are read back in
    parallel. An expectation-maximization model keeps them spread over the cluster, so they never
    meet on one machine; an online model is one matrix, which is read as plain numbers.
    """
    path = scratch_path(spark, "topic-model")
    model.write().save(path)
    if model.isDistributed():
        # Terms are stored as -1, -2, ...; documents have ids from 0.
        terms = spark.read.parquet(f"{path}/oldModel/data/topicCounts").where("id < 0")
        cells = terms.select((-F.col("id") - 1).alias("term_index"), F.posexplode(vector_to_array("topicWeights")).alias("topic", "weight"))
    else:
        matrix = "struct<numRows: int, values: array<double>>"  # topics are its columns, one after another
        stored = spark.read.schema(f"topicsMatrix {matrix}").parquet(f"{path}/data")
        cells = stored.select(F.col("topicsMatrix.numRows").alias("terms"), F.posexplode("topicsMatrix.values").alias("at", "weight"))
        cells = cells.select((F.col("at") % F.col("terms")).alias("term_index"), F.floor(F.col("at") / F.col("terms")).alias("topic"), "weight")
    totals = cells.groupBy("topic").agg(F.sum("weight").alias("total"))
    return cells.join(totals, "topic").select(F.col("topic").cast("int").alias("topic"), F.col("term_index").cast("int").alias("term_index"), (F.col("weight") / F.col("total")).alias("weight"))
