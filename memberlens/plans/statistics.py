"""Statistics of the activity export and of payments: summaries, correlations, percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.ranking import rank_lookup, row_index
from memberlens.operators.stats import (
    approx_percentiles,
    column_stats,
    correlation_matrix,
    percentile_exclusive,
)
from memberlens.plans.reports import MONEY
from memberlens.sources.tables import read_table

# Numeric columns of the activity export, in table order (everything but the key).
ACTIVITY_COLUMNS = [
    "days_to_lastlogin", "weeks_to_lastlogin", "max_distinct_chat_contacts_hourly",
    "hour_to_max_chat_contacts", "fraud_status", "email_action", "total_chat_days", "total_chat",
    "max_chat_per_receiver", "mean_chat", "total_msg_days", "total_msg", "max_msg_per_receiver",
    "mean_msg", "sd_msg", "max_msg", "total_login_days", "total_login", "mean_login", "sd_login",
    "max_login", "activehours", "access_request", "add_favourite", "wink",
    "profile_views_before_purchase", "public_pics", "private_pics", "females_been_viewed",
    "viewed_by_females", "winks_send", "winks_received", "favourites_add", "favourites_received",
    "private_key_request", "ghost_msg",
]

# The twelve activity columns whose pairwise correlations are reported.
CORRELATION_COLUMNS = [
    "days_to_lastlogin", "total_chat_days", "total_chat", "mean_chat", "total_msg_days",
    "total_msg", "mean_msg", "total_login_days", "total_login", "mean_login", "max_login",
    "activehours",
]

PERCENTILE_TILES = (0, 5, 25, 50, 90, 95, 100)
APPROX_TILES = (5, 25, 50, 90, 95)
RANK_POSITIONS = (0, 9, 99, 999, 9999)


def activity_column_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, max and min of every numeric column of the activity export."""
    return column_stats(read_table(spark, tables_dir, "activity_summary"), ACTIVITY_COLUMNS)


ACTIVITY_COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CAST(max({c}) AS DOUBLE) AS max, CAST(min({c}) AS DOUBLE) AS min FROM activity_summary"
    for c in ACTIVITY_COLUMNS
)


def activity_correlation_matrix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of twelve activity columns."""
    return correlation_matrix(read_table(spark, tables_dir, "activity_summary"), CORRELATION_COLUMNS)


ACTIVITY_CORRELATION_MATRIX_SQL = (
    "WITH r AS (SELECT * FROM activity_summary WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CORRELATION_COLUMNS)
    + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) < 2 OR stddev_pop({a}) = 0 "
        f"OR stddev_pop({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS corr FROM r"
        for a in CORRELATION_COLUMNS
        for b in CORRELATION_COLUMNS
    )
)


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments").select("pnum", "p_month", "paid")


def payment_percentiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact n+1-rule percentiles of all non-null payment amounts."""
    return percentile_exclusive(_payments(spark, tables_dir), "paid", PERCENTILE_TILES)


def payer_totals(payments: DataFrame) -> DataFrame:
    """Per payer, the exact sum of non-null amounts; payers with no amount are left out."""
    totals = payments.groupBy("pnum").agg(F.sum(F.col("paid").cast(MONEY)).cast("double").alias("total"))
    return totals.where(F.col("total").isNotNull())


def payer_total_percentiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact n+1-rule percentiles of per-payer totals: how spend spreads across payers."""
    return percentile_exclusive(payer_totals(_payments(spark, tables_dir)), "total", PERCENTILE_TILES)


def _percentile_sql(values_sql: str) -> str:
    tiles = ", ".join(str(t) for t in PERCENTILE_TILES)
    return f"""
WITH v AS (SELECT x, row_number() OVER (ORDER BY x) AS i FROM ({values_sql}) WHERE x IS NOT NULL),
c AS (SELECT count(*) AS n FROM v),
t AS (SELECT CAST(unnest([{tiles}]) AS DOUBLE) AS tile),
p AS (SELECT tile, n, tile / 100.0 * (n + 1) AS h, floor(tile / 100.0 * (n + 1)) AS k FROM t, c)
SELECT tile,
       CASE WHEN n = 0 THEN NULL
            WHEN n = 1 OR k <= 0 THEN (SELECT x FROM v WHERE i = 1)
            WHEN k >= n THEN (SELECT x FROM v WHERE i = p.n)
            ELSE (SELECT x FROM v WHERE i = p.k)
                 + (h - k) * ((SELECT x FROM v WHERE i = p.k + 1) - (SELECT x FROM v WHERE i = p.k))
       END AS value,
       CAST(n AS BIGINT) AS n
FROM p
"""


PAYMENT_PERCENTILES_SQL = _percentile_sql("SELECT paid AS x FROM payments")

PAYER_TOTAL_PERCENTILES_SQL = _percentile_sql(
    "SELECT CAST(sum(CAST(paid AS DECIMAL(28,10))) AS DOUBLE) AS x FROM payments GROUP BY pnum"
)


def approx_payment_percentiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payment percentiles from mergeable quantile summaries, one pass."""
    return approx_percentiles(_payments(spark, tables_dir), "paid", APPROX_TILES)


def payment_value_positions(payments: DataFrame) -> DataFrame:
    """The consecutive 0-based position of every non-null amount in ascending order."""
    values = payments.select(F.col("paid").alias("value")).where(F.col("value").isNotNull())
    return row_index(values, ["value"], "position").select("position", "value")


def payment_value_positions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null payment amount with its position in ascending order."""
    return payment_value_positions(_payments(spark, tables_dir))


PAYMENT_VALUE_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY paid) - 1 AS position, paid AS value
FROM payments WHERE paid IS NOT NULL
"""


def payment_rank_lookup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amounts at positions 0, 9, 99, 999 and 9999 of the ascending order."""
    return rank_lookup(_payments(spark, tables_dir), "paid", RANK_POSITIONS)


PAYMENT_RANK_LOOKUP_SQL = f"""
SELECT position, value FROM (
  SELECT row_number() OVER (ORDER BY paid) - 1 AS position, paid AS value
  FROM payments WHERE paid IS NOT NULL)
WHERE position IN ({", ".join(str(p) for p in RANK_POSITIONS)})
"""
