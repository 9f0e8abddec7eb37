import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from memberlens.llm import warc


def records(spark, pages):
    df = spark.createDataFrame(pages, "id long, uri string, payload string")
    name = lambda c: F.when(F.col(c).isNotNull(), F.concat(F.lit("urn:page:"), F.col(c)))
    return warc.mark_revisits(df, "id", "payload").select(F.coalesce(name("id"), F.lit("urn:page:")).alias("record_id"), "uri", "payload", name("refers_to").alias("refers_to"))


def test_round_trip(spark, tmp_path):
    big = "".join(chr(33 + i * i % 90) for i in range(18 << 20))  # its member doesn't end in a zero byte
    pages = [(1, "http://a.example/", "x" * 1000), (5, None, "x" * 1000), (3, "http://b.example/a b\r\nX: y", "x" * 1000), (4, "u", "é" * 499), (6, "u", "é" * 499), (7, "u", None), (8, "u", ""), (9, "u", big), (10, "u", "WARC/1.1\r\n\r\n\0"), (None, "u", "lost")]
    path = str(tmp_path / "archives")
    warc.write_archives(records(spark, pages).coalesce(1), path, "2016-01-01T00:00:00Z")
    found = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for i, _, payload in pages:
        data, r = (payload or "").encode(), found[f"urn:page:{'' if i is None else i}"]
        revisit = i in (1, 3)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", "urn:page:5") if revisit else ("response", None))
        assert r["payload"] == (None if revisit else data)
    # Other programs can read the files.
    text = b"".join(gzip.open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert text.count(b"WARC-Record-ID") == len(pages)


def test_archives_are_limited_by_bytes(spark, tmp_path):
    noise = lambda n: "".join(map(chr, random.Random(n).choices(range(33, 126), k=300_000)))
    pages = [(n, "u", noise(n)) for n in range(60)]
    path = str(tmp_path / "archives")
    warc.write_archives(records(spark, pages).coalesce(1), path, "2016-01-01T00:00:00Z", archive_bytes=4 << 20)
    sizes = [os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-")]
    assert len(sizes) > 3 and max(sizes) <= (4 << 20) + 1
    found = {r["record_id"]: r["payload"].decode() for r in warc.read_archives(spark, path).collect()}
    assert found == {f"urn:page:{n}": text for n, _, text in pages}


def test_damage_is_an_error():
    record = warc.build_record("urn:x", None, "2016-01-01T00:00:00Z", b"payload")
    assert warc.parse_record(record)["payload"] == b"payload"
    # Corrupted on purpose for the test.
    for bad in (record.replace(b"payload\r\n\r\n", b"pay10ad\r\n\r\n"), record[:-5], record + b"x"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    with pytest.raises(ValueError):
        list(warc.read_members(gzip.compress(record)[:-9]))


def test_empty_table(spark, tmp_path):
    warc.write_archives(records(spark, []), str(tmp_path / "none"), "2016-01-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
