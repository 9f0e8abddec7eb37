"""Engagement, payer and contact network jobs."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from memberlens.plans import engagement, network, payers
from memberlens.sources.tables import read_table
from memberlens.streaming import visits
from memberlens.streaming.visits import read_visit_table, start_visit_load
from tests.oracle import assert_same_rows

SQL_QUERIES = [
    (engagement.activity_from_logs_query, engagement.ACTIVITY_FROM_LOGS_SQL),
    (engagement.signup_retention_query, engagement.SIGNUP_RETENTION_SQL),
    (payers.payer_month_flow_query, payers.PAYER_MONTH_FLOW_SQL),
    (payers.referrer_revenue_query, payers.REFERRER_REVENUE_SQL),
    (network.contact_replies_query, network.CONTACT_REPLIES_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_QUERIES, ids=[q.__name__ for q, _ in SQL_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)


def test_months_without_payers_get_a_row(spark):
    rows = [(1, "2015-01", 5.0), (1, "2015-01", 5.0), (2, "2015-01", -5.0), (1, "2015-04", 1.0), (3, None, 2.0)]
    flow = payers.payer_month_flow(spark.createDataFrame(rows, "pnum long, p_month string, paid double"))
    assert sorted(map(tuple, flow.collect())) == [
        ("2015-01", 1, 1, 0, 0, 0), ("2015-02", 0, 0, 0, 0, 1), ("2015-03", 0, 0, 0, 0, 0), ("2015-04", 1, 0, 0, 1, 0)
    ]


def test_url_host(spark):
    # made-up addresses
    urls = {
        "https://user:pw@Site.example:8080/a@b": "site.example", "http:// www.a.example ?x": "www.a.example", "x://": None,
        "http://a@:80": None, "plain": None, None: None, "HTTP://B.example#top": "b.example",
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.host for r in df.withColumn("host", payers.url_host(df.url)).collect()} == urls


def test_return_forecast_never_sees_the_future(spark, sf01):
    payments = spark.read.parquet(f"{sf01}/payments.parquet")
    scored = {r.pnum: r for r in payers.payer_return_forecast(payments).collect()}
    mean = lambda flag: sum(p := [r.probability for r in scored.values() if r.returned == flag]) / len(p)
    assert mean(True) > mean(False)
    earlier = payers.payer_return_forecast(payments.where("p_month < '2015-10'")).collect()
    assert {r.pnum: r.probability for r in earlier} == {k: r.probability for k, r in scored.items()}
    assert not any(r.returned for r in earlier)


def test_member_rank_solves_its_equation(spark, odd):
    contacts = spark.read.parquet(f"{odd}/contacts.parquet")
    got = {r.pnum: r for r in network.member_rank(contacts).collect()}
    links = {(r.hp, r.up) for r in contacts.collect() if r.hp is not None and r.up is not None and r.hp != r.up}
    sent = {}
    for hp, _ in links:
        sent[hp] = sent.get(hp, 0) + 1
    assert set(got) == {x for link in links for x in link}
    scores = dict.fromkeys(got, 1 / len(got))
    for _ in range(200):
        idle = sum(s for v, s in scores.items() if v not in sent)
        new = dict.fromkeys(got, (0.15 + 0.85 * idle) / len(got))
        for hp, up in links:
            new[up] += 0.85 * scores[hp] / sent[hp]
        scores = new
    assert all(abs(got[v].score / s - 1) < 1e-4 for v, s in scores.items())
    assert all(r.senders == sum(up == v for _, up in links) for v, r in list(got.items())[:50])


def test_sharing_scores_leaves_the_links_in_place(spark):
    kept = lambda rows, names, key: spark.createDataFrame(rows, names).repartition(8, key).persist()
    pairs = kept([(1, 2), (1, 3), (2, 3)], "hp long, up long", "hp")
    scores = kept([(1, 2, 0.5), (2, 1, 0.25), (3, 0, 0.25)], "pnum long, links long, score double", "pnum")
    assert (pairs.count(), scores.count()) == (3, 3)  # stored from here on
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        received = network.received_scores(pairs, scores)
        # the sums' own shuffle and no other
        assert received._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 1
        assert {r.pnum: r.received for r in received.collect()} == {2: 0.25, 3: 0.5}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        pairs.unpersist()
        scores.unpersist()


def test_suggestions_are_new_and_complete(spark):
    # two made-up circles; sender 0 knows everybody but one, sender 1 everybody
    people = range(100, 130)
    rows = [(s, u) for s in range(2, 40) for u in people if (u + s) % 2 == 0 and (u * s) % 3]
    rows += [(0, u) for u in people if u != 117] + [(1, u) for u in people] + [(1, 1), (None, 5), (5, None), (100, 101)]
    job = network.contact_suggestions(spark.createDataFrame(rows, "hp long, up long"), tastes=3)
    known = {(h, u) for h, u in rows if h is not None and u is not None and h != u}
    candidates = {u for _, u in known}
    found = {}
    for r in sorted(job.rows.collect()):
        found.setdefault(r.hp, []).append(r)
    for hp in {h for h, _ in known}:
        own = found.get(hp, [])
        open_ = {u for u in candidates if u != hp and (hp, u) not in known}
        assert [r.rank for r in own] == list(range(1, min(10, len(open_)) + 1))
        assert len({r.up for r in own}) == len(own) and {r.up for r in own} <= open_
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))
    assert 0 < job.hit_rate <= 1


@pytest.mark.parametrize("rows, want", [([], []), ([(1, 1), (None, 2)], []), ([(1, 2)], []), ([(1, 2), (1, 2), (3, 4)], [(1, 4), (3, 2)])])
def test_suggestions_from_few_contacts(spark, rows, want):
    job = network.contact_suggestions(spark.createDataFrame(rows, "hp long, up long"))
    assert sorted((r.hp, r.up) for r in job.rows.collect()) == want


def test_suggestions_follow_tastes_where_there_are_any(spark):
    # made-up circles: senders of each one only contact its own 40 members
    rng = random.Random(2)
    rows = [(s, 1000 + 100 * (s % 4) + u) for s in range(200) for u in rng.sample(range(40), 15)]
    job = network.contact_suggestions(spark.createDataFrame(rows, "hp long, up long"), tastes=6)
    assert job.hit_rate > 0.25  # the ten most contacted of all 160 would find about 0.07
    circle = F.col("up").between(1000 + F.col("hp") % 4 * 100, 1040 + F.col("hp") % 4 * 100)
    assert job.rows.where(~circle).count() < 0.05 * job.rows.count()


def test_suggestions_are_as_good_as_the_most_contacted_members(spark, sf001):
    contacts = read_table(spark, sf001, "contacts")
    pairs = contacts.where("hp != up").groupBy("hp", "up").count().toPandas()
    part = spark.createDataFrame(pairs).select("hp", "up", (F.pmod(F.xxhash64("hp", "up", F.lit(5)), F.lit(10_000)) < 1000).alias("hidden")).toPandas()
    pairs = pairs.merge(part, on=["hp", "up"])
    known = pairs[~pairs.hidden]
    popular = known.groupby("up")["count"].sum().sort_values(ascending=False).index.tolist()
    met = known.groupby("hp")["up"].agg(set).to_dict()
    hits = 0
    for hp, up in pairs[pairs.hidden][["hp", "up"]].itertuples(index=False):
        new = (u for u in popular if u != hp and u not in met.get(hp, ()))
        hits += up in itertools.islice(new, 10)
    # These members have no tastes of their own, so nothing can beat that by much.
    assert network.contact_suggestions(contacts).hit_rate >= 0.97 * hits / pairs.hidden.sum()


def test_visit_load_stores_each_visit_once(spark, tmp_path):
    at = dt.datetime(2015, 3, 1, 23, 59)
    first = [(1, at), (2, at), (2, at), (3, at + dt.timedelta(days=1))]
    later = [(1, at), (4, at - dt.timedelta(days=9)), (5, at + dt.timedelta(minutes=1))]
    schema = "visit_id long, visit_ts timestamp"
    source, table = str(tmp_path / "log"), str(tmp_path / "table")
    stream = lambda: spark.readStream.schema(schema).parquet(source)
    stored = lambda: sorted((r.visit_id, r.visit_day.day) for r in read_visit_table(spark, table, stream().schema).collect())
    spark.createDataFrame(first, schema).write.parquet(source)
    start_visit_load(stream(), table, str(tmp_path / "a")).awaitTermination()
    assert stored() == [(1, 1), (2, 1), (3, 2)]
    spark.createDataFrame(later, schema).write.mode("append").parquet(source)
    start_visit_load(stream(), table, str(tmp_path / "a")).awaitTermination()
    everything = [(1, 1), (2, 1), (3, 2), (4, 20), (5, 2)]
    assert stored() == everything
    start_visit_load(stream(), table, str(tmp_path / "b")).awaitTermination()
    assert stored() == everything


def test_visit_load_spreads_a_large_batch_over_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(visits, "VISITS_PER_TASK", 100)
    source, table = str(tmp_path / "log"), str(tmp_path / "table")
    rows = spark.range(4000).select(F.col("id").alias("visit_id"), F.lit(dt.datetime(2015, 3, 1, 12)).alias("visit_ts"))
    rows.union(rows.where("visit_id < 50")).write.parquet(source)
    start_visit_load(spark.readStream.schema(rows.schema).parquet(source), table, str(tmp_path / "a")).awaitTermination()
    stored = read_visit_table(spark, table, rows.schema)
    assert sorted(r.visit_id for r in stored.collect()) == list(range(4000))
    assert max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) < 300
