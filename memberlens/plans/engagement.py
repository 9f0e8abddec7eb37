"""How members use the site: activity features from the raw logs, and retention by signup month.

Every ``*_SQL`` constant states the same result in plain SQL, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.time import month_text, utc_day, utc_hour, utc_month
from memberlens.sources.tables import read_table


def _logins(visits: DataFrame) -> DataFrame:
    """Known members' visits to the login page, replayed ones once."""
    found = visits.where((F.col("landing_page") == "/login") & F.col("pnum").isNotNull())
    return found.select("visit_id", "pnum", "visit_ts").dropDuplicates(["visit_id"])


def _daily_features(chats_and_mails: DataFrame, logins: DataFrame) -> DataFrame:
    """Per member and kind of event: events, days with events, and their spread over those days."""
    events = chats_and_mails.select("pnum", "kind", utc_day("contact_ts").alias("day"))
    events = events.union(logins.select("pnum", F.lit("login"), utc_day("visit_ts")))
    daily = events.groupBy("pnum", "kind", "day").agg(F.count(F.lit(1)).alias("n"))
    features = []
    for kind in ("chat", "msg", "login"):
        n = F.when(F.col("kind") == kind, F.col("n"))
        features += [
            F.count(n).cast("int").alias(f"total_{kind}_days"),
            F.sum(n).cast("int").alias(f"total_{kind}"),
            F.avg(n).alias(f"mean_{kind}"),
            F.stddev_samp(n).alias(f"sd_{kind}"),
            F.max(n).cast("int").alias(f"max_{kind}"),
        ]
    last_login = F.max(F.when(F.col("kind") == "login", F.col("day")))
    return daily.groupBy("pnum").agg(*features, last_login.alias("_last_login"))


def activity_from_logs(members: DataFrame, contacts: DataFrame, visits: DataFrame, as_of: str = "2016-01-01") -> DataFrame:
    """Chat, mail and login features of every member, from the contact and visit logs.

    Per kind: events, days with events, most and mean events a day and their sample deviation
    (null below two such days); for chats and mails the most to one receiver; the most receivers
    chatted with in one clock hour and that hour (the earliest on ties); days and whole weeks from
    the last login to ``as_of``. What a member never did counts 0; hour and last login are then null.

    All features come from counts per member and day, receiver or hour, which are combined before
    the shuffle, so a member with a large share of the log isn't gathered in one task.
    """
    kind = F.when(F.col("channel") == "chat", "chat").when(F.col("channel") == "mail", "msg")
    sent = contacts.select(F.col("hp").alias("pnum"), "up", "contact_ts", kind.alias("kind")).where("kind is not null and pnum is not null")
    per_receiver = sent.where("up is not null").groupBy("pnum", "kind", "up").agg(F.count(F.lit(1)).cast("double").alias("n"))
    receivers = per_receiver.groupBy("pnum").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("n"))).alias(f"max_{k}_per_receiver") for k in ("chat", "msg")]
    )
    hourly = sent.where("kind = 'chat' and up is not null").select("pnum", "up", utc_hour("contact_ts").alias("hour")).distinct()
    busiest = hourly.groupBy("pnum", "hour").agg(F.count(F.lit(1)).alias("n")).groupBy("pnum").agg(F.max(F.struct("n", (-F.col("hour")).alias("minus_hour"))).alias("_busiest"))

    out = members.select("pnum")
    for features in (_daily_features(sent, _logins(visits)), receivers, busiest):
        out = out.join(features, "pnum", "left")
    days = F.datediff(F.lit(as_of).cast("date"), "_last_login")
    or_zero = lambda *names: [F.coalesce(n, F.lit(0)).alias(n) for n in names]
    return out.select(
        "pnum",
        days.alias("days_to_lastlogin"),
        (days / 7).cast("int").alias("weeks_to_lastlogin"),
        F.coalesce("_busiest.n", F.lit(0)).cast("int").alias("max_distinct_chat_contacts_hourly"),
        F.pmod(-F.col("_busiest.minus_hour"), F.lit(24)).cast("int").alias("hour_to_max_chat_contacts"),
        *or_zero("total_chat_days", "total_chat", "max_chat_per_receiver", "mean_chat"), "sd_chat", *or_zero("max_chat"),
        *or_zero("total_msg_days", "total_msg", "max_msg_per_receiver", "mean_msg"), "sd_msg", *or_zero("max_msg"),
        *or_zero("total_login_days", "total_login", "mean_login"), "sd_login", *or_zero("max_login"),
    )


def activity_from_logs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat, mail and login features of every member, from the raw logs."""
    return activity_from_logs(*(read_table(spark, tables_dir, t) for t in ("members", "contacts", "visits")))


ACTIVITY_FROM_LOGS_SQL = """
WITH e AS (
  SELECT hp AS pnum, up, contact_ts AS ts, CASE channel WHEN 'chat' THEN 'chat' WHEN 'mail' THEN 'msg' END AS kind
  FROM contacts WHERE channel IN ('chat', 'mail')
  UNION ALL
  SELECT pnum, NULL, visit_ts, 'login' FROM (SELECT DISTINCT visit_id, pnum, visit_ts FROM visits WHERE landing_page = '/login')),
d AS (SELECT pnum, kind, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS n FROM e GROUP BY ALL),
f AS (SELECT pnum, kind, count(*) AS days, sum(n) AS total, avg(n) AS mean, stddev_samp(n) AS sd, max(n) AS most, max(day) AS last
      FROM d GROUP BY ALL),
r AS (SELECT pnum, kind, max(n) AS most
      FROM (SELECT pnum, kind, up, count(*) AS n FROM e WHERE up IS NOT NULL GROUP BY ALL) GROUP BY ALL),
h AS (SELECT pnum, hour, count(DISTINCT up) AS n FROM (SELECT *, epoch_us(ts) // 3600000000 AS hour FROM e WHERE kind = 'chat' AND up IS NOT NULL)
      GROUP BY ALL),
b AS (SELECT pnum, n, hour FROM h QUALIFY row_number() OVER (PARTITION BY pnum ORDER BY n DESC, hour) = 1)
SELECT m.pnum, DATE '2016-01-01' - l.last AS days_to_lastlogin, (DATE '2016-01-01' - l.last) // 7 AS weeks_to_lastlogin,
       coalesce(b.n, 0) AS max_distinct_chat_contacts_hourly, b.hour % 24 AS hour_to_max_chat_contacts,
       coalesce(c.days, 0) AS total_chat_days, CAST(coalesce(c.total, 0) AS BIGINT) AS total_chat,
       CAST(coalesce(rc.most, 0) AS DOUBLE) AS max_chat_per_receiver, coalesce(c.mean, 0) AS mean_chat, c.sd AS sd_chat, coalesce(c.most, 0) AS max_chat,
       coalesce(g.days, 0) AS total_msg_days, CAST(coalesce(g.total, 0) AS BIGINT) AS total_msg,
       CAST(coalesce(rg.most, 0) AS DOUBLE) AS max_msg_per_receiver, coalesce(g.mean, 0) AS mean_msg, g.sd AS sd_msg, coalesce(g.most, 0) AS max_msg,
       coalesce(l.days, 0) AS total_login_days, CAST(coalesce(l.total, 0) AS BIGINT) AS total_login,
       coalesce(l.mean, 0) AS mean_login, l.sd AS sd_login, coalesce(l.most, 0) AS max_login
FROM members m
LEFT JOIN f c ON c.pnum = m.pnum AND c.kind = 'chat'
LEFT JOIN f g ON g.pnum = m.pnum AND g.kind = 'msg'
LEFT JOIN f l ON l.pnum = m.pnum AND l.kind = 'login'
LEFT JOIN r rc ON rc.pnum = m.pnum AND rc.kind = 'chat'
LEFT JOIN r rg ON rg.pnum = m.pnum AND rg.kind = 'msg'
LEFT JOIN b ON b.pnum = m.pnum
"""


def signup_retention(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Per signup month and number of months since then: members who visited in that month.

    A visit before the signup doesn't count. Every cohort has a row for each month up to that of the
    last visit by anyone. The visits are reduced to each member's last one per month before they
    meet the members.
    """
    signups = members.where("signup_ts is not null").select("pnum", "signup_ts", utc_month("signup_ts").alias("_cohort"))
    newest = visits.agg(F.max(utc_month("visit_ts"))).head()[0]
    seen = visits.where("pnum is not null").groupBy("pnum", utc_month("visit_ts").alias("_month")).agg(F.max("visit_ts").alias("_last"))
    active = seen.join(signups, "pnum").where("_last >= signup_ts")
    counts = active.groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("_active"))
    cohorts = signups.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size")).where(F.col("_cohort") <= F.lit(newest))
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), F.lit(newest).cast("int") - F.col("_cohort"))).alias("months_since"))
    members_active = F.coalesce("_active", F.lit(0))
    return grid.join(counts, ["_cohort", "months_since"], "left").select(
        month_text("_cohort").alias("cohort"), "months_since", "cohort_size",
        members_active.alias("active_members"), (members_active / F.col("cohort_size")).alias("retention"),
    )


def signup_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each signup month's members who visit one, two and more months later."""
    return signup_retention(read_table(spark, tables_dir, "members"), read_table(spark, tables_dir, "visits"))


SIGNUP_RETENTION_SQL = """
WITH s AS (SELECT pnum, signup_ts, date_trunc('month', make_timestamp(epoch_us(signup_ts))) AS c FROM members),
v AS (SELECT pnum, visit_ts, date_trunc('month', make_timestamp(epoch_us(visit_ts))) AS m FROM visits),
g AS (SELECT c, count(*) AS cohort_size, unnest(range(0, date_diff('month', c, (SELECT max(m) FROM v)) + 1)) AS k FROM s GROUP BY c),
a AS (SELECT c, date_diff('month', c, m) AS k, count(DISTINCT pnum) AS n FROM s JOIN v USING (pnum) WHERE visit_ts >= signup_ts GROUP BY ALL)
SELECT strftime(g.c, '%Y-%m') AS cohort, g.k AS months_since, cohort_size, coalesce(n, 0) AS active_members, coalesce(n, 0) / cohort_size AS retention
FROM g LEFT JOIN a ON a.c = g.c AND a.k = g.k
"""
