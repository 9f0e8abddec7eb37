"""Reports over the site's raw logs: payers, referrers, contacts and member lists.

Each report is a function of DataFrames; a ``*_query(spark, tables_dir)`` beside it binds it
to the stored tables, and a ``*_SQL`` constant states the same result in plain SQL over
tables registered under their own names, as an independent check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.time import utc_day
from memberlens.operators.relational import (
    count_distinct_per_key,
    group_count,
    left_join_features,
    top_by_distinct,
    top_k,
    top_k_by_count,
)
from memberlens.operators.ranking import row_index
from memberlens.operators.sketches import approx_distinct_per_key, approx_top_values
from memberlens.session import checkpoint_dir
from memberlens.sources.csv import read_payments_csv
from memberlens.sources.tables import read_table

# Money is summed as an exact decimal and returned as a double, so the total does not
# depend on the order in which partitions are added up.
MONEY = "decimal(28,10)"


# --- payer roll-up and high-value payers -------------------------------------------------


def payer_rollup(payments: DataFrame) -> DataFrame:
    """Per payer: ``times`` (payment rows, not distinct months), ``first_month`` and
    ``last_month`` (least and greatest non-null month as text) and ``total`` (sum of non-null
    amounts, refunds included). Partial aggregates are combined map-side, so a payer with a
    third of all rows costs one row per map task in the shuffle."""
    return payments.groupBy("pnum").agg(
        F.count(F.lit(1)).alias("times"),
        F.min("p_month").alias("first_month"),
        F.max("p_month").alias("last_month"),
        F.sum(F.col("paid").cast(MONEY)).cast("double").alias("total"),
    )


def payer_rollup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-payer roll-up of the payments table."""
    return payer_rollup(read_table(spark, tables_dir, "payments").select("pnum", "p_month", "paid"))


PAYER_ROLLUP_SQL = """
SELECT pnum, count(*) AS times, min(p_month) AS first_month, max(p_month) AS last_month,
       CAST(sum(CAST(paid AS DECIMAL(28,10))) AS DOUBLE) AS total
FROM payments GROUP BY pnum
"""


def high_value_payers(
    payments: DataFrame,
    start: str = "2015-07",
    end: str = "2015-11",
    min_times: int = 10,
    min_total: float = 350,
) -> DataFrame:
    """Payers with more than ``min_times`` payments or more than ``min_total`` paid, whose
    last payment month lies in ``[start, end)``.

    The month window filters the roll-up, never the payments: totals, counts and the last
    month always cover the whole history.
    """
    rollup = payer_rollup(payments)
    heavy = (F.col("times") > min_times) | (F.col("total") > min_total)
    window = (F.col("last_month") >= start) & (F.col("last_month") < end)
    return rollup.where(heavy & window)


def high_value_payers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-value payers read straight from the payments table."""
    return high_value_payers(read_table(spark, tables_dir, "payments").select("pnum", "p_month", "paid"))


HIGH_VALUE_PAYERS_SQL = """
SELECT pnum, count(*) AS times, min(p_month) AS first_month, max(p_month) AS last_month,
       CAST(sum(CAST(paid AS DECIMAL(28,10))) AS DOUBLE) AS total
FROM payments GROUP BY pnum
HAVING (count(*) > 10 OR CAST(sum(CAST(paid AS DECIMAL(28,10))) AS DOUBLE) > 350)
   AND max(p_month) >= '2015-07' AND max(p_month) < '2015-11'
"""


def payer_month_series(payments: DataFrame) -> DataFrame:
    """Per payer and month (null month is a group): payment rows and the exact amount paid,
    the series behind the roll-up for following spend over time."""
    return payments.groupBy("pnum", "p_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("paid").cast(MONEY)).cast("double").alias("amount"),
    )


def payer_month_series_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer and month, payment rows and amount."""
    return payer_month_series(read_table(spark, tables_dir, "payments").select("pnum", "p_month", "paid"))


PAYER_MONTH_SERIES_SQL = """
SELECT pnum, p_month, count(*) AS payments, CAST(sum(CAST(paid AS DECIMAL(28,10))) AS DOUBLE) AS amount
FROM payments GROUP BY pnum, p_month
"""


@dataclass
class PayerReport:
    """The payers found and how many there are."""

    rows: DataFrame
    row_count: int


def high_value_payers_report(spark: SparkSession, csv_path: str, **params) -> PayerReport:
    """Read the payments CSV export (declared schema, month kept as text), find the
    high-value payers and count them. The result is stored for the count and the caller."""
    checkpoint_dir(spark)
    rows = high_value_payers(read_payments_csv(spark, csv_path), **params).checkpoint()
    return PayerReport(rows, rows.count())


# --- visit log -----------------------------------------------------------------------------


def referrer_counts(visits: DataFrame) -> DataFrame:
    """Visit rows per referrer exactly as stored (null and empty string are groups)."""
    return group_count(visits.select("referrer"), ["referrer"])


def referrer_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit rows per referrer."""
    return referrer_counts(read_table(spark, tables_dir, "visits"))


REFERRER_COUNTS_SQL = "SELECT referrer, count(*) AS cnt FROM visits GROUP BY referrer"


def top_referrers(visits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent referrers; ties by referrer ascending, null first."""
    return top_k_by_count(visits.select("referrer"), "referrer", k)


def top_referrers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent referrers."""
    return top_referrers(read_table(spark, tables_dir, "visits"))


TOP_REFERRERS_SQL = """
SELECT referrer, count(*) AS cnt FROM visits GROUP BY referrer
ORDER BY cnt DESC, referrer ASC NULLS FIRST LIMIT 20
"""


def approx_top_referrers(visits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent referrers from mergeable frequency sketches."""
    return approx_top_values(visits.select("referrer"), "referrer", k)


def approx_top_referrers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent referrers, estimated in one pass."""
    return approx_top_referrers(read_table(spark, tables_dir, "visits"))


# Host part of a referring URL: lower-cased, surrounding blanks removed, scheme, user, port,
# path, query and fragment dropped.
HOST_PATTERN = "^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)"


def referrer_host(referrer) -> F.Column:
    """The referring host, or null when the referrer is absent or has no host."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(referrer)), HOST_PATTERN, 1), F.lit(""))


def referrer_host_counts(visits: DataFrame) -> DataFrame:
    """Visit rows and distinct referrer spellings per referring host (null: no host).

    Upper-cased, blank-padded and query-string variants of one source are counted together,
    which raw referrer counts split apart. Both counts aggregate map-side; the distinct
    spellings are de-duplicated per (host, referrer) before the per-host count.
    """
    hosts = visits.select(referrer_host(F.col("referrer")).alias("host"), "referrer")
    return hosts.groupBy("host").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("referrer").alias("referrer_variants")
    )


def referrer_host_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit rows and referrer spellings per referring host."""
    return referrer_host_counts(read_table(spark, tables_dir, "visits"))


REFERRER_HOST_COUNTS_SQL = f"""
SELECT nullif(regexp_extract(lower(trim(referrer)), '{HOST_PATTERN}', 1), '') AS host,
       count(*) AS visits, count(DISTINCT referrer) AS referrer_variants
FROM visits GROUP BY 1
"""


def late_visit_share(visits: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of the visit time: visit rows, rows written more than
    ``late_after_seconds`` after the visit, and their share.

    This is the lateness a stream of visits would have to wait for.
    """
    late = (F.unix_micros("logged_at") - F.unix_micros("visit_ts")) > F.lit(late_after_seconds * 1_000_000)
    per_day = visits.select(utc_day("visit_ts").alias("visit_day"), late.alias("_late")).groupBy("visit_day").agg(
        F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("_late"), 1)).alias("late_visits")
    )
    return per_day.withColumn("late_share", F.col("late_visits") / F.col("visits"))


def late_visit_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visit day, the share of visit rows written more than an hour late."""
    return late_visit_share(read_table(spark, tables_dir, "visits").select("visit_ts", "logged_at"))


LATE_VISIT_SHARE_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(visit_ts) / 86400000000) AS INTEGER) AS visit_day,
       count(*) AS visits,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(visit_ts) > 3600000000) AS late_visits,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(visit_ts) > 3600000000) / count(*) AS late_share
FROM visits GROUP BY 1
"""


def _visits_in_order(visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Distinct known visits at their global position in (member, time) order, each with the time
    of the one before (``_prev_ts``) and whether it starts a session (``_starts``)."""
    known = visits.select("visit_id", "pnum", "visit_ts").where(F.col("pnum").isNotNull())
    distinct = known.dropDuplicates(["visit_id"])
    ordered = row_index(distinct.select("pnum", "visit_ts"), ["pnum", "visit_ts"], "_pos")
    previous = ordered.select(
        (F.col("_pos") + 1).alias("_pos"), F.col("pnum").alias("_prev_pnum"), F.col("visit_ts").alias("_prev_ts")
    )
    gap = F.unix_micros("visit_ts") - F.unix_micros("_prev_ts")
    starts = (
        F.col("_prev_pnum").isNull() | (F.col("_prev_pnum") != F.col("pnum")) | (gap > F.lit(gap_seconds * 1_000_000))
    )
    return ordered.join(previous, "_pos", "left").withColumn("_starts", starts)


def visit_sessions(visits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per member: distinct visits, sessions (a new session starts at a member's first visit
    and after every gap of more than ``gap_seconds``), first and last visit time.

    Replayed copies of a visit (same ``visit_id``) count once; anonymous visits are left out.
    No window is partitioned by member, so a member with a third of all visits does not land
    in one task: visits get global positions in (member, time) order from a range-partitioned
    sort that splits even one member across partitions, each visit is paired with the one
    just before it by a join on position (hashed evenly), and sessions are counted with a
    map-side partial aggregate.
    """
    return _visits_in_order(visits, gap_seconds).groupBy("pnum").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("_starts"), 1)).alias("sessions"),
        F.min("visit_ts").alias("first_visit"),
        F.max("visit_ts").alias("last_visit"),
    )


def visit_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, visits and 30-minute-gap sessions from the click log."""
    return visit_sessions(read_table(spark, tables_dir, "visits"))


VISIT_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT visit_id, pnum, visit_ts FROM visits WHERE pnum IS NOT NULL),
g AS (SELECT pnum, visit_ts, lag(visit_ts) OVER (PARTITION BY pnum ORDER BY visit_ts) AS prev FROM v)
SELECT pnum, count(*) AS visits,
       count(*) FILTER (WHERE prev IS NULL OR epoch_us(visit_ts) - epoch_us(prev) > 1800000000) AS sessions,
       min(visit_ts) AS first_visit, max(visit_ts) AS last_visit
FROM g GROUP BY pnum
"""


def session_lengths(visits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each member's sessions with their first and last visit, number of visits and length.

    Sessions are cut as in :func:`visit_sessions`. In the global order of visits a session ends
    where the next one starts, so only the starting visits are numbered and paired; no task has to
    hold a member's visits.
    """
    ordered = _visits_in_order(visits, gap_seconds)
    starts = row_index(ordered.where("_starts").select("_pos", "pnum", "visit_ts", "_prev_ts"), ["_pos"], "_number")
    following = starts.select((F.col("_number") - 1).alias("_number"), F.col("_pos").alias("_next"), F.col("_prev_ts").alias("_end"))
    last = ordered.agg(F.max(F.struct("_pos", "visit_ts")).alias("_last")).head()["_last"]
    after, end = (last["_pos"] + 1, last["visit_ts"]) if last else (None, None)
    session_end = F.coalesce("_end", F.lit(end).cast("timestamp"))
    return starts.join(following, "_number", "left").select(
        "pnum",
        F.col("visit_ts").alias("session_start"),
        session_end.alias("session_end"),
        (F.coalesce("_next", F.lit(after).cast("long")) - F.col("_pos")).alias("visits"),
        ((F.unix_micros(session_end) - F.unix_micros("visit_ts")) / 1_000_000).alias("length_seconds"),
    )


def session_lengths_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, visits and length of every member's sessions, from the click log."""
    return session_lengths(read_table(spark, tables_dir, "visits"))


SESSION_LENGTHS_SQL = """
WITH v AS (SELECT DISTINCT visit_id, pnum, visit_ts FROM visits WHERE pnum IS NOT NULL),
g AS (SELECT *, lag(visit_ts) OVER (PARTITION BY pnum ORDER BY visit_ts, visit_id) AS prev FROM v),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(visit_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY pnum ORDER BY visit_ts, visit_id) AS session FROM g)
SELECT pnum, min(visit_ts) AS session_start, max(visit_ts) AS session_end, count(*) AS visits,
       (epoch_us(max(visit_ts)) - epoch_us(min(visit_ts))) / 1000000.0 AS length_seconds
FROM s GROUP BY pnum, session
"""


# --- contacts ------------------------------------------------------------------------------


def distinct_contacts_per_member(contacts: DataFrame) -> DataFrame:
    """For every sender ``hp`` (null is a group), the number of distinct recipients."""
    return count_distinct_per_key(contacts.select("hp", "up"), "hp", "up")


def distinct_contacts_per_member_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct recipients per contact sender."""
    return distinct_contacts_per_member(read_table(spark, tables_dir, "contacts"))


DISTINCT_CONTACTS_PER_MEMBER_SQL = "SELECT hp, count(DISTINCT up) AS cnt FROM contacts GROUP BY hp"


def approx_distinct_contacts(contacts: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct recipients per sender from mergeable HLL sketches; exact for
    senders with few recipients, within a few percent for the largest."""
    return approx_distinct_per_key(contacts.select("hp", "up"), "hp", "up", lg_k)


def approx_distinct_contacts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct recipients per contact sender."""
    return approx_distinct_contacts(read_table(spark, tables_dir, "contacts"))


def most_contacted_member(contacts: DataFrame) -> DataFrame:
    """The sender with the most distinct recipients; ties to the smallest ``hp``, null last."""
    return top_by_distinct(contacts.select("hp", "up"), "hp", "up", 1)


MOST_CONTACTED_MEMBER_SQL = """
SELECT hp, count(DISTINCT up) AS cnt FROM contacts GROUP BY hp
ORDER BY cnt DESC, hp ASC NULLS LAST LIMIT 1
"""


def contact_channel_mix(contacts: DataFrame) -> DataFrame:
    """Per sender and channel (null sender is a group): contact rows and distinct recipients.

    Channel mix per member is a behaviour feature beside the contact totals; counts
    aggregate map-side, and distinct recipients are de-duplicated per (sender, channel,
    recipient) before the count, so a sender with a third of all contacts is spread out.
    """
    return contacts.groupBy("hp", "channel").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_distinct("up").alias("recipients")
    )


def contact_channel_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact rows and distinct recipients per sender and channel."""
    return contact_channel_mix(read_table(spark, tables_dir, "contacts").select("hp", "up", "channel"))


CONTACT_CHANNEL_MIX_SQL = """
SELECT hp, channel, count(*) AS contacts, count(DISTINCT up) AS recipients
FROM contacts GROUP BY hp, channel
"""


# --- payments and member lists -------------------------------------------------------------


def largest_payments(payments: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` payments by amount descending with a full tie-break."""
    order = [F.col("paid").desc_nulls_last(), F.col("pnum").asc(), F.col("p_month").asc_nulls_last()]
    return top_k(payments.select("pnum", "p_month", "paid"), order, n)


def largest_payments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest payments."""
    return largest_payments(read_table(spark, tables_dir, "payments"))


LARGEST_PAYMENTS_SQL = """
SELECT pnum, p_month, paid FROM payments
ORDER BY paid DESC NULLS LAST, pnum ASC, p_month ASC NULLS LAST LIMIT 5
"""


def members_over(members: DataFrame, threshold: int = 30) -> DataFrame:
    """Members whose age is known and strictly above ``threshold``; ages kept as stored."""
    return members.select("pnum", "age").where(F.col("age") > threshold)


def members_over_30_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members older than 30."""
    return members_over(read_table(spark, tables_dir, "members"), 30)


MEMBERS_OVER_30_SQL = "SELECT pnum, age FROM members WHERE age > 30"


def member_cast_rename(members: DataFrame) -> DataFrame:
    """Key, label and two attributes as doubles under model-facing names."""
    return members.select(
        F.col("pnum").cast("double").alias("id"),
        F.col("paid").cast("double").alias("label"),
        F.col("relationship").cast("double").alias("relationship"),
        F.col("age").cast("double").alias("age"),
    )


def member_cast_rename_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member key, label and two attributes as doubles."""
    return member_cast_rename(read_table(spark, tables_dir, "members"))


MEMBER_CAST_RENAME_SQL = """
SELECT CAST(pnum AS DOUBLE) AS id, CAST(paid AS DOUBLE) AS label,
       CAST(relationship AS DOUBLE) AS relationship, CAST(age AS DOUBLE) AS age
FROM members
"""


def union_training_and_new(members: DataFrame) -> DataFrame:
    """Labelled members stacked with members awaiting a label, matched by column name."""
    cols = ["pnum", "paid", "age", "signup_device"]
    training = members.select(*cols).where(F.col("paid").isNotNull())
    new = members.select("signup_device", "age", "paid", "pnum").where(F.col("paid").isNull())
    return training.unionByName(new)


def union_training_and_new_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled and unlabelled members stacked into one table."""
    return union_training_and_new(read_table(spark, tables_dir, "members"))


UNION_TRAINING_AND_NEW_SQL = """
SELECT pnum, paid, age, signup_device FROM members WHERE paid IS NOT NULL
UNION ALL
SELECT pnum, paid, age, signup_device FROM members WHERE paid IS NULL
"""


def activity_not_null(activity: DataFrame) -> DataFrame:
    """Three activity columns under model-facing names, rows with unknown active hours
    dropped (the filter reaches the Parquet scan)."""
    return activity.where(F.col("activehours").isNotNull()).select(
        "pnum",
        F.col("total_login").alias("logins"),
        F.col("total_login_days").alias("activedays"),
        "activehours",
    )


def activity_not_null_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login counts and active hours of activity rows with known active hours."""
    return activity_not_null(read_table(spark, tables_dir, "activity_summary"))


ACTIVITY_NOT_NULL_SQL = """
SELECT pnum, total_login AS logins, total_login_days AS activedays, activehours
FROM activity_summary WHERE activehours IS NOT NULL
"""


# --- account features ----------------------------------------------------------------------

ACCOUNT_FEATURES = ["max_volume", "email_action", "public_photo", "private_photo", "featured_photo", "hidden_photo"]


def account_feature_join(
    members: DataFrame, chat_peaks: DataFrame, mail_actions: DataFrame, photo_counts: DataFrame
) -> DataFrame:
    """Every member left-joined to chat, mail and photo features on ``pnum``, zero-filled.

    A member with a, b and c rows in the three tables gives max(a,1)*max(b,1)*max(c,1) rows.
    """
    base = members.select("pnum", "is_host")
    features = [
        (chat_peaks, ["max_volume"]),
        (mail_actions, ["email_action"]),
        (photo_counts, ["public_photo", "private_photo", "featured_photo", "hidden_photo"]),
    ]
    return left_join_features(base, features, "pnum")


def account_feature_join_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members left-joined to zero-filled chat, mail and photo features."""
    t = lambda name: read_table(spark, tables_dir, name)
    return account_feature_join(t("members"), t("chat_peaks"), t("mail_actions"), t("photo_counts"))


ACCOUNT_FEATURE_JOIN_SQL = """
SELECT m.pnum, m.is_host,
       coalesce(c.max_volume, 0) AS max_volume, coalesce(a.email_action, 0) AS email_action,
       coalesce(p.public_photo, 0) AS public_photo, coalesce(p.private_photo, 0) AS private_photo,
       coalesce(p.featured_photo, 0) AS featured_photo, coalesce(p.hidden_photo, 0) AS hidden_photo
FROM members m
LEFT JOIN chat_peaks c ON m.pnum = c.pnum
LEFT JOIN mail_actions a ON m.pnum = a.pnum
LEFT JOIN photo_counts p ON m.pnum = p.pnum
"""
