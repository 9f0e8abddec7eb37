"""The paying base: how it changes by month, where payers come from and who is likely to return.

Every ``*_SQL`` constant states the same result in plain SQL, as an independent check.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions.time import month_text, parse_month
from memberlens.operators.models import class_one_probability, require_two_classes
from memberlens.operators.relational import repartition_cached
from memberlens.plans.reports import MONEY
from memberlens.sources.tables import read_table


def payer_month_flow(payments: DataFrame) -> DataFrame:
    """Per calendar month: payers, of them new, continuing and returning ones, and lapsed payers.

    A member pays in a month with any positive amount. A continuing payer paid in the month before
    as well, a returning one only earlier, and a lapsed one in the month before but not in this one.
    A window sees one row per member and month, so its size is bounded by the calendar.
    """
    paying = payments.where("paid > 0 and p_month is not null").select("pnum", parse_month("p_month").alias("month")).distinct()
    history = Window.partitionBy("pnum").orderBy("month")
    states = paying.select("month", F.lag("month").over(history).alias("before"), F.lead("month").over(history).alias("after"))
    monthly = states.groupBy("month").agg(
        F.count(F.lit(1)).alias("payers"),
        F.count_if(F.col("before").isNull()).alias("new_payers"),
        F.count_if(F.col("before") == F.col("month") - 1).alias("continuing_payers"),
        F.count_if(F.coalesce(F.col("after") != F.col("month") + 1, F.lit(True))).alias("_leaving"),
    )
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("month"))
    lapsed = monthly.select((F.col("month") + 1).alias("month"), F.col("_leaving").alias("lapsed_payers"))
    joined = calendar.join(monthly, "month", "left").join(lapsed, "month", "left").na.fill(0)
    returning = F.col("payers") - F.col("new_payers") - F.col("continuing_payers")
    return joined.select(month_text("month").alias("p_month"), "payers", "new_payers", "continuing_payers", returning.alias("returning_payers"), "lapsed_payers")


def payer_month_flow_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, continuing, returning and lapsed payers by month."""
    return payer_month_flow(read_table(spark, tables_dir, "payments"))


PAYER_MONTH_FLOW_SQL = """
WITH p AS (SELECT DISTINCT pnum, CAST(p_month || '-01' AS DATE) AS m FROM payments WHERE paid > 0 AND p_month IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM p), (SELECT max(m) FROM p), INTERVAL 1 MONTH)) AS DATE) AS m),
s AS (SELECT m, pnum, min(m) OVER (PARTITION BY pnum) AS first, lag(m) OVER (PARTITION BY pnum ORDER BY m) AS prev FROM p)
SELECT strftime(c.m, '%Y-%m') AS p_month, count(s.pnum) AS payers, count(*) FILTER (WHERE first = c.m) AS new_payers,
       count(*) FILTER (WHERE prev = c.m - INTERVAL 1 MONTH) AS continuing_payers,
       count(*) FILTER (WHERE prev < c.m - INTERVAL 1 MONTH) AS returning_payers,
       (SELECT count(*) FROM p WHERE p.m = c.m - INTERVAL 1 MONTH AND NOT EXISTS (SELECT 1 FROM p q WHERE q.pnum = p.pnum AND q.m = c.m)) AS lapsed_payers
FROM c LEFT JOIN s ON s.m = c.m GROUP BY c.m
"""


def url_host(url: Column) -> Column:
    """Host of a web address in lower case, without user name and port; null if there is none."""
    between = F.btrim(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(" \t\n\x0b\f\r"))
    return F.nullif(F.lower(F.regexp_replace(F.regexp_replace(between, "(?s)^.*@", ""), r":\d+\z", "")), F.lit(""))


def referrer_revenue(visits: DataFrame, payments: DataFrame) -> DataFrame:
    """Members, payers and revenue by the host that referred each member's first visit.

    Members without visits, and those whose first visit has no referring host, count under a null
    host. Both logs are reduced to a row per member before they are joined.
    """
    first = visits.where("pnum is not null").groupBy("pnum").agg(F.min(F.struct("visit_ts", "visit_id", url_host(F.col("referrer")).alias("host"))).alias("_first"))
    paid = payments.where("pnum is not null").groupBy("pnum").agg(F.sum(F.col("paid").cast(MONEY)).alias("_paid"), F.lit(1).alias("_pays"))
    return first.join(paid, "pnum", "full").groupBy(F.col("_first.host").alias("host")).agg(
        F.count(F.lit(1)).alias("members"), F.count("_pays").alias("payers"), F.coalesce(F.sum("_paid").cast("double"), F.lit(0.0)).alias("revenue")
    )


def referrer_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, payers and revenue by first referring host."""
    return referrer_revenue(read_table(spark, tables_dir, "visits"), read_table(spark, tables_dir, "payments"))


REFERRER_REVENUE_SQL = r"""
WITH v AS (SELECT pnum, referrer FROM visits WHERE pnum IS NOT NULL QUALIFY row_number() OVER (PARTITION BY pnum ORDER BY visit_ts, visit_id) = 1),
h AS (SELECT pnum, nullif(lower(regexp_replace(regexp_replace(trim(regexp_extract(referrer, '://([^/?#]*)', 1)), '^.*@', ''), ':[0-9]+$', '')), '') AS host FROM v),
p AS (SELECT pnum, sum(CAST(paid AS DECIMAL(28,10))) AS paid FROM payments GROUP BY pnum)
SELECT host, count(*) AS members, count(p.pnum) AS payers, coalesce(CAST(sum(paid) AS DOUBLE), 0) AS revenue
FROM h FULL JOIN p ON p.pnum = h.pnum GROUP BY host
"""


# --- forecast --------------------------------------------------------------------------------

HISTORY_FEATURES = ["months_since_paid", "months_since_first", "paying_months", "recent_months", "payments", "refunds", "amount"]


def payer_histories(payments: DataFrame, month: str, within: int = 3) -> DataFrame:
    """Members with payment rows before ``month``, described by those rows alone, and whether they
    ``returned``: paid in ``month`` or one of the ``within - 1`` months after it."""
    now = parse_month(F.lit(month))
    rows = payments.where("p_month is not null").select("pnum", "paid", (parse_month("p_month") - now).alias("age"))
    past, pays = F.col("age") < 0, F.coalesce(F.col("paid") > 0, F.lit(False))
    monthly = rows.groupBy("pnum", "age").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(pays).alias("pays"), F.count_if(F.col("paid") < 0).alias("refunds"), F.sum(F.col("paid").cast(MONEY)).alias("amount")
    )
    paid_then = past & (F.col("pays") > 0)
    histories = monthly.where(F.col("age") < within).groupBy("pnum").agg(
        F.count_if(past).alias("_months"),
        F.coalesce(-F.max(F.when(paid_then, F.col("age"))), F.lit(99)).alias("months_since_paid"),
        (-F.min("age")).alias("months_since_first"),
        F.count_if(paid_then).alias("paying_months"),
        F.count_if(paid_then & (F.col("age") >= -within)).alias("recent_months"),
        F.log1p(F.sum(F.when(past, F.col("rows")))).alias("payments"),
        F.log1p(F.sum(F.when(past, F.col("refunds")))).alias("refunds"),
        F.log1p(F.greatest(F.sum(F.when(past, F.col("amount"))).cast("double"), F.lit(0.0))).alias("amount"),
        F.coalesce(F.bool_or((F.col("age") >= 0) & (F.col("pays") > 0)), F.lit(False)).alias("returned"),
    )
    known = histories.where("_months > 0")
    return known.select("pnum", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in HISTORY_FEATURES], "returned")


def payer_return_forecast(payments: DataFrame, learn_at: str = "2015-07", score_at: str = "2015-10") -> DataFrame:
    """Probability that each past payer pays again within three months of ``score_at``.

    The model learns who returned at ``learn_at`` from what was known before it, and then sees only
    what was known before ``score_at``. ``learn_at`` must lie three months or more earlier, so that
    the labels it learns from were known by then.
    """
    train = repartition_cached(payer_histories(payments, learn_at).withColumn("label", F.col("returned").cast("double")))
    require_two_classes(train)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=HISTORY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=20, regParam=0.001, family="binomial"),
    ]).fit(train)
    train.unpersist()
    return model.transform(payer_histories(payments, score_at)).select("pnum", class_one_probability().alias("probability"), "returned")


def payer_return_forecast_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which past payers are likely to pay again in the last quarter of 2015, and who did."""
    return payer_return_forecast(read_table(spark, tables_dir, "payments"))
