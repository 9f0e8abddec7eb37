import os
import tempfile
import uuid

import pytest

from memberlens.functions.vectors import line_to_array
from memberlens.sources.csv import PAYMENTS_SCHEMA, read_csv, read_payments_csv, write_csv
from memberlens.sources.text import parse_delimited, read_vector_lines, read_whole_files

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def _derby_url():
    # an in-memory database inside the test's own JVM
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


PAYMENT_ROWS = [(1, "2015-07", 10.5), (1, "2015-07", 10.5), (2, None, None), (3, "2014-01", -5.0)]


def test_csv_keeps_month_as_text_and_refuses_existing_path(spark):
    df = spark.createDataFrame(PAYMENT_ROWS, PAYMENTS_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(), "export")
    write_csv(df, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "pnum,p_month,paid"
    back = read_payments_csv(spark, out)
    assert dict(back.dtypes) == {"pnum": "bigint", "p_month": "string", "paid": "double"}
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        write_csv(df.limit(1), out)
    assert len(read_csv(spark, out, PAYMENTS_SCHEMA).collect()) == len(PAYMENT_ROWS)


def test_parse_delimited_trims_and_nulls(spark):
    lines = spark.createDataFrame([(" 7 , 2015-07 ,  1.5",), ("8,,",), ("  ,2014-01, -2 ",)], "line string")
    got = parse_delimited(lines, "line", "pnum BIGINT, p_month STRING, paid DOUBLE").collect()
    assert [tuple(r) for r in got] == [(7, "2015-07", 1.5), (8, None, None), (None, "2014-01", -2.0)]


@pytest.mark.parametrize("read", [lambda df: df.select("c"), lambda df: df.groupBy().count()])
def test_surplus_fields_are_an_error_whatever_is_read(spark, read):
    lines = spark.createDataFrame([("1,2,3",), ("1,2,3,4",)], "line string")
    with pytest.raises(Exception, match="too many fields"):
        read(parse_delimited(lines, "line", "a INT, b INT, c INT")).collect()


def test_line_to_array_skips_id(spark):
    df = spark.createDataFrame([("17, 1.5,  2,3",), ("18,,4,   5 ",)], "line string")
    got = [r[0] for r in df.select(line_to_array("line")).collect()]
    assert got == [[1.5, 2.0, 3.0], [None, 4.0, 5.0]]


def test_vector_lines_skip_empty_and_keep_file_order(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "counts.txt")
    with open(path, "w") as fh:
        fh.write("1 2 3\n\n4 5 6\n7 8 9\n\n\n10 11 12\n")
    rows = read_vector_lines(spark, path).orderBy("line_index").collect()
    assert [(r.line_index, list(r.features)) for r in rows] == [
        (0, [1.0, 2.0, 3.0]), (1, [4.0, 5.0, 6.0]), (2, [7.0, 8.0, 9.0]), (3, [10.0, 11.0, 12.0])
    ]


def test_whole_files_keep_content_and_empty_files(spark):
    folder = tempfile.mkdtemp()
    docs = {"1.txt": "first line\n\nsecond été\n", "2.txt": "", "3.txt": "no newline"}
    for name, content in docs.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    got = {r.file_name: r.document for r in read_whole_files(spark, folder).collect()}
    assert got == docs


def test_line_numbers_follow_files_across_many_splits(spark):
    folder = tempfile.mkdtemp()
    expected = []
    for f in range(3):
        lines = [f"{f} {i} {i % 7}" for i in range(1500)]
        with open(os.path.join(folder, f"part-{f}.txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [[float(x) for x in line.split()] for line in lines]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_vector_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = [list(r.features) for r in sorted(rows, key=lambda r: r.line_index)]
    assert sorted(r.line_index for r in rows) == list(range(len(expected)))
    assert got == expected


def test_whole_files_from_a_glob(spark):
    folder = tempfile.mkdtemp()
    docs = {"a.txt": "one", "b.txt": "", "c.md": "skip"}
    for name, content in docs.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(content)
    got = {r.file_name: r.document for r in read_whole_files(spark, os.path.join(folder, "*.txt")).collect()}
    assert got == {"a.txt": "one", "b.txt": ""}
