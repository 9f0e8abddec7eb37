"""Results that must not depend on cores, file splits, odd names or degenerate inputs."""

import pytest
from pyspark.sql import functions as F

from memberlens.operators.relational import repartition_cached
from memberlens.plans import features, learning, reports
from memberlens.sources.text import parse_delimited, read_vector_lines, read_whole_files


def placed(df):
    cached = repartition_cached(df, 4)
    rows = cached.select(F.spark_partition_id(), F.monotonically_increasing_id(), "*").collect()
    cached.unpersist()
    return rows


def test_training_rows_are_placed_by_content(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS x")
    assert placed(df.repartition(3)) == placed(df.orderBy(F.desc("id")).coalesce(1))


def test_all_lines_are_numbered_when_the_cores_change(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(200_000).selectExpr("CAST(id AS STRING) AS value").coalesce(1).write.text(path)
    lines = read_vector_lines(spark, path)
    spark.conf.set("spark.sql.files.minPartitionNum", "37")
    try:
        found = lines.agg(F.count("*"), F.sum((F.col("line_index") == F.col("features")[0]).cast("int"))).head()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert tuple(found) == (200_000, 200_000)


@pytest.fixture
def database():
    return "jdbc:derby:memory:robustness;create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "pushDownPredicate": "false"}


def test_surplus_fields_are_an_error(spark):
    lines = spark.createDataFrame([("1, a",), ("2",), (None,)], "line string")
    assert sorted(map(tuple, parse_delimited(lines, "line", "n INT, s STRING").collect()), key=str) == [(1, "a"), (2, None), (None, None)]
    with pytest.raises(Exception, match="too many fields"):
        parse_delimited(spark.createDataFrame([("1,a,LOST",)], "line string"), "line", "n INT, s STRING").collect()


def test_file_names_stay_as_they_are(spark, tmp_path):
    for name in ("a+b.txt", "50%.txt", "c%20d.txt"):
        (tmp_path / name).write_text("x")
    assert {r["file_name"] for r in read_whole_files(spark, str(tmp_path)).collect()} == {"a+b.txt", "50%.txt", "c%20d.txt"}


def test_user_names_are_no_hosts(spark):
    # Credentials made up for the test.
    df = spark.createDataFrame([("https://user:pw@site.example/a",), ("https://site.example/@x",)], "referrer string")
    assert {r[0] for r in df.select(reports.referrer_host(F.col("referrer"))).collect()} == {"site.example"}


def test_fewer_distinct_points_than_clusters(spark):
    columns = learning.SEGMENT_FEATURES
    rows = [(i, *[1.0] * len(columns)) for i in range(5)]
    same = spark.createDataFrame(rows, "pnum long, " + ", ".join(f"{c} double" for c in columns))
    assert sorted(map(tuple, learning.segment_users(same, ks=(2, 3)).rows.collect())) == [(2, 0, 5), (2, 1, 0), (3, 0, 5), (3, 1, 0), (3, 2, 0)]


def test_categories_are_numbered_in_ascending_order(spark):
    columns = features.CATEGORICAL_CANDIDATES
    rows = [(v,) * len(columns) for v in (1, 0, -1)]
    found = features.index_categorical(spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))).where("slot = 0")
    assert sorted((r["value"], r["category_index"]) for r in found.collect()) == [(-1.0, 0), (0.0, 1), (1.0, 2)]


def test_session_lengths(spark):
    at = lambda minute: f"2015-01-01 {minute // 60:02d}:{minute % 60:02d}:00"
    rows = [(1, 7, at(0)), (2, 7, at(30)), (2, 7, at(30)), (3, 7, at(61)), (4, 8, at(62)), (5, None, at(63)), (6, 8, at(70))]
    visits = spark.createDataFrame(rows, "visit_id long, pnum long, t string").withColumn("visit_ts", F.to_timestamp("t"))
    found = reports.session_lengths(visits).orderBy("pnum", "session_start").collect()
    assert [(r["pnum"], r["visits"], r["length_seconds"]) for r in found] == [(7, 2, 1800.0), (7, 1, 0.0), (8, 2, 480.0)]
    assert reports.session_lengths(visits.limit(0)).count() == 0
