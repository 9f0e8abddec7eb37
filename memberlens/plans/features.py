"""Feature preparation jobs: activity vectors, labelled account examples, indexers, splits."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.features import (
    as_arrays,
    assemble_features,
    fit_category_indexer,
    fit_label_indexer,
    key_split,
    label_decoder,
    labeled_examples,
)
from memberlens.plans.reports import ACCOUNT_FEATURE_JOIN_SQL, ACCOUNT_FEATURES, account_feature_join
from memberlens.sources.tables import read_table

# Activity columns gathered into one vector, in this order.
ASSEMBLED_ACTIVITY = ["total_chat", "total_msg", "total_login_days", "total_login", "mean_login"]

# Member attributes whose vector slots are tested for being categorical, in slot order.
CATEGORICAL_CANDIDATES = ["gender", "seeking", "relationship", "valid_email", "profile_complete"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def assemble_activity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five activity columns as one unscaled vector per row (an error if any is null)."""
    activity = _t(spark, tables_dir, "activity_summary")
    return as_arrays(assemble_features(activity, ASSEMBLED_ACTIVITY, keep=["pnum"]))


ASSEMBLE_FEATURES_SQL = (
    "SELECT pnum, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in ASSEMBLED_ACTIVITY)
    + "] AS features FROM activity_summary"
)


def account_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with zero-filled chat, mail and photo features as (pnum, label, features)."""
    t = lambda name: _t(spark, tables_dir, name)
    joined = account_feature_join(t("members"), t("chat_peaks"), t("mail_actions"), t("photo_counts"))
    return labeled_examples(joined, "is_host", ACCOUNT_FEATURES, keep=["pnum"])


def labeled_examples_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members' zero-filled chat, mail and photo features as (pnum, label, features array)."""
    return as_arrays(account_examples(spark, tables_dir))


LABELED_EXAMPLES_SQL = (
    f"WITH j AS ({ACCOUNT_FEATURE_JOIN_SQL})\nSELECT pnum, CAST(is_host AS DOUBLE) AS label, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in ACCOUNT_FEATURES)
    + "] AS features FROM j"
)


def index_labels(members: DataFrame, col: str = "signup_device") -> DataFrame:
    """Each distinct non-null value with its row count and frequency index (most frequent
    first, ties by value). The fitted indexer is applied to the per-value counts, so only
    one row per distinct value is transformed."""
    present = members.select(col).where(F.col(col).isNotNull())
    model = fit_label_indexer(present, col)
    counts = present.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
    return model.transform(counts).select(F.col(col).alias("label"), "cnt", "label_index")


def index_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signup devices with their row counts and frequency indices."""
    return index_labels(_t(spark, tables_dir, "members"))


INDEX_LABELS_SQL = """
SELECT signup_device AS label, count(*) AS cnt,
       CAST(row_number() OVER (ORDER BY count(*) DESC, signup_device ASC) - 1 AS DOUBLE) AS label_index
FROM members WHERE signup_device IS NOT NULL GROUP BY signup_device
"""


def index_categorical(members: DataFrame, max_categories: int = 4) -> DataFrame:
    """``(slot, value, category_index)`` for each slot with at most ``max_categories``
    distinct values, over rows where all candidate attributes are known. Indices follow the
    ascending order of the values."""
    spark = members.sparkSession
    complete = members.select(*[F.col(c).cast("double").alias(c) for c in CATEGORICAL_CANDIDATES]).dropna()
    vectors = VectorAssembler(inputCols=CATEGORICAL_CANDIDATES, outputCol="features").transform(complete)
    model = fit_category_indexer(vectors, "features", "indexed", max_categories)
    rows = [
        (int(slot), float(value), int(index))
        for slot, mapping in model.categoryMaps.items()
        for index, value in enumerate(sorted(mapping))
    ]
    return spark.createDataFrame(rows, "slot int, value double, category_index int")


def index_categorical_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical slots among five member attributes, with each value's category index."""
    return index_categorical(_t(spark, tables_dir, "members"))


INDEX_CATEGORICAL_SQL = (
    "WITH c AS (SELECT * FROM members WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL_CANDIDATES)
    + "),\nv AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT DISTINCT {i} AS slot, CAST({c} AS DOUBLE) AS value FROM c"
        for i, c in enumerate(CATEGORICAL_CANDIDATES)
    )
    + ")\nSELECT CAST(slot AS INTEGER) AS slot, value, "
    "CAST(row_number() OVER (PARTITION BY slot ORDER BY value) - 1 AS INTEGER) AS category_index\n"
    "FROM v WHERE slot IN (SELECT slot FROM v GROUP BY slot HAVING count(*) <= 4)"
)


def decode_labels(members: DataFrame, col: str = "signup_device") -> DataFrame:
    """Index each member's value with the frequency indexer, then decode the index back to
    the original text through the same mapping."""
    present = members.select("pnum", col).where(F.col(col).isNotNull())
    model = fit_label_indexer(present, col)
    indexed = model.transform(present)
    decoded = label_decoder(model, "label_index", "decoded").transform(indexed)
    return decoded.select("pnum", "label_index", "decoded")


def decode_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's signup-device index decoded back to its text."""
    return decode_labels(_t(spark, tables_dir, "members"))


DECODE_LABELS_SQL = f"""
WITH l AS ({INDEX_LABELS_SQL})
SELECT m.pnum, l.label_index, l.label AS decoded
FROM members m JOIN l ON m.signup_device = l.label
"""


def train_test_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members split 90/10 by a seeded hash of pnum (seed 11)."""
    members = _t(spark, tables_dir, "members").select("pnum")
    return key_split(members, "pnum", (0.9, 0.1), 11)
