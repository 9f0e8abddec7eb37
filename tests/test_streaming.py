import datetime as dt
import hashlib
import json
import os
import tempfile

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from memberlens.streaming.index import folder_index_writer, read_folder_index, search_index_writer, start_word_index
from memberlens.streaming.lines import (
    file_line_stream,
    read_word_counts,
    start_word_counts,
    write_tagged_lines,
)
from memberlens.streaming.totals import TotalsTable

T0 = dt.datetime(2015, 12, 1, 18, 0, 0)


def _write_file(spark, folder, idx, rows):
    """Write one small Parquet file of lines and give it a distinct modification time."""
    df = spark.createDataFrame(rows, "received_at timestamp, value string").coalesce(1)
    tmp = tempfile.mkdtemp(prefix="lines-part-")
    df.write.mode("overwrite").parquet(tmp)
    (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    target = os.path.join(folder, f"lines-{idx:05d}.parquet")
    with open(os.path.join(tmp, part), "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    stamp = 1_600_000_000 + idx
    os.utime(target, (stamp, stamp))


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


# made-up stream lines for the test, one list per arriving file
FILES = [
    [(_at(0.5), "a b a"), (_at(1.0), "A  b  ")],
    [(_at(6.0), "a c"), (_at(2.0), "late b")],  # the second line belongs to the first batch
    [(_at(7.0), "b"), (_at(-7200.0), "hours late")],  # far behind every line seen so far
    [(_at(11.0), ""), (_at(12.0), "   "), (_at(13.0), "x\ty")],
]


def _java_split(line):
    """Split on single spaces, dropping trailing empty pieces; '' stays ['']."""
    if line == "":
        return [""]
    parts = line.lower().split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _expected():
    from collections import Counter

    counts = Counter()
    for rows in FILES:
        for ts, line in rows:
            start = ts.replace(microsecond=0) - dt.timedelta(seconds=ts.second % 5)
            for w in _java_split(line):
                counts[(start, w)] += 1
    return counts


def test_word_counts_per_batch_with_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, sink, ckpt = (os.path.join(root, n) for n in ("in", "out", "ckpt"))
    os.makedirs(source)
    _write_file(spark, source, 0, FILES[0])
    _write_file(spark, source, 1, FILES[1])
    start_word_counts(file_line_stream(spark, source, files_per_trigger=1), sink, ckpt).awaitTermination()
    first = {(r.batch_start, r.word): r.cnt for r in read_word_counts(spark, sink).collect()}
    assert first[(_at(0), "a")] == 3 and first[(_at(5), "a")] == 1 and first[(_at(5), "c")] == 1
    for i in (2, 3):
        _write_file(spark, source, i, FILES[i])
    start_word_counts(file_line_stream(spark, source, files_per_trigger=1), sink, ckpt).awaitTermination()
    rows = read_word_counts(spark, sink).collect()
    assert {(r.batch_start, r.word): r.cnt for r in rows} == dict(_expected())
    assert len(rows) == len(_expected())  # each interval and word once, late lines and restart included


def _files(folder):
    return sum(len(names) for _, _, names in os.walk(folder))


def test_totals_replace_whole_slices(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="totals-test-"), "table")
    schema = "batch_start timestamp, word string, cnt long"
    table = TotalsTable(folder, schema, slice_seconds=10)
    counts = lambda *rows: spark.createDataFrame([(_at(s), w, n) for s, w, n in rows], schema)
    stored = lambda: sorted(map(tuple, TotalsTable(folder, schema).read(spark).collect()), key=str)
    assert stored() == []
    table.add(counts((0, "a", 1), (5, "a", 2), (20, "b", 1)), 0)
    touched = table.add(counts((5, "a", 3), (5, None, 1)), 1)
    assert sorted((r.word or "", r.cnt) for r in touched.collect()) == [("", 1), ("a", 5)]
    want = [(_at(0), "a", 1), (_at(5), "a", 5), (_at(5), None, 1), (_at(20), "b", 1)]
    assert stored() == sorted(want, key=str)
    # a micro-batch that runs again, in a new run, doesn't count twice; an empty one changes nothing
    again = TotalsTable(folder, schema, slice_seconds=10)
    again.add(counts((5, "a", 3), (5, None, 1)), 1)
    again.add(counts(), 2)
    assert stored() == sorted(want, key=str)


def test_number_of_stored_files_does_not_grow_with_batches(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="totals-test-"), "table")
    table = TotalsTable(folder, "batch_start timestamp, word string, cnt long")
    sizes = []
    for i in range(20):
        table.add(spark.createDataFrame([(_at(5 * (i % 3)), "a", 1)], table.schema), i)
        sizes.append(_files(folder))
    assert max(sizes[10:]) <= max(sizes[:10])
    assert sum(r.cnt for r in table.read(spark).collect()) == 20


class RecordedIndex(DataSource):
    """Stands for a search index: keeps one file per document id, so that a document that is
    written again takes the place of the earlier one."""

    @classmethod
    def name(cls):
        return "recorded_index"

    def writer(self, schema, overwrite):
        return IndexWriter(self.options, overwrite)


class IndexWriter(DataSourceWriter):
    def __init__(self, options, overwrite):
        assert not overwrite
        self.folder, self.id = options["path"], options["es.mapping.id"]

    def write(self, rows):
        for row in rows:
            name = hashlib.sha256(row[self.id].encode()).hexdigest()
            with open(os.path.join(self.folder, name), "w") as out:
                json.dump([row[self.id], row["batch_start"].isoformat(), row["words"], row["total"]], out)
        return WriterCommitMessage()


def test_search_index_holds_each_document_once(spark):
    spark.dataSource.register(RecordedIndex)
    root = tempfile.mkdtemp(prefix="search-index-test-")
    source, index, ckpt, totals = (os.path.join(root, n) for n in ("in", "index", "ckpt", "totals"))
    os.makedirs(source)
    os.makedirs(index)
    for part in (FILES[:2], FILES[2:]):  # the second part after a restart
        for rows in part:
            _write_file(spark, source, len(os.listdir(source)), rows)
        writer = search_index_writer(index, "recorded_index")
        start_word_index(file_line_stream(spark, source, files_per_trigger=1), ckpt, totals, writer).awaitTermination()
    docs = [json.load(open(os.path.join(index, name))) for name in os.listdir(index)]
    assert {(dt.datetime.fromisoformat(start).replace(tzinfo=None), word): total for _, start, word, total in docs} == dict(_expected())
    assert len({doc_id for doc_id, *_ in docs}) == len(docs) == len(_expected())
    assert "2015-12-01 18:00:00|a" in {doc_id for doc_id, *_ in docs}


def test_word_index_documents_replace_on_restart(spark):
    root = tempfile.mkdtemp(prefix="index-test-")
    source, index, ckpt, totals = (os.path.join(root, n) for n in ("in", "index", "ckpt", "totals"))
    os.makedirs(source)
    for i, rows in enumerate(FILES[:2]):
        _write_file(spark, source, i, rows)
    start_word_index(file_line_stream(spark, source, files_per_trigger=1), ckpt, totals, folder_index_writer(index)).awaitTermination()
    for i in (2, 3):
        _write_file(spark, source, i, FILES[i])
    start_word_index(file_line_stream(spark, source, files_per_trigger=1), ckpt, totals, folder_index_writer(index)).awaitTermination()
    docs = read_folder_index(spark, index).collect()
    got = {(r.batch_start, r.words): r.total for r in docs}
    assert len(docs) == len(got)
    assert got == dict(_expected())


def test_tagged_lines_keep_every_line(spark):
    root = tempfile.mkdtemp(prefix="tag-test-")
    source, sink, ckpt = (os.path.join(root, n) for n in ("in", "out", "ckpt"))
    os.makedirs(source)
    for i, rows in enumerate(FILES):
        _write_file(spark, source, i, rows)
    write_tagged_lines(file_line_stream(spark, source, files_per_trigger=1), sink, ckpt).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    assert sorted((r.received_at, r.value) for r in rows) == sorted(x for f in FILES for x in f)
    for r in rows:
        assert r.batch_start == r.received_at.replace(microsecond=0) - dt.timedelta(seconds=r.received_at.second % 5)


def test_tagged_lines_resume_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="tag-restart-")
    source, sink, ckpt = (os.path.join(root, n) for n in ("in", "out", "ckpt"))
    os.makedirs(source)
    _write_file(spark, source, 0, FILES[0])
    write_tagged_lines(file_line_stream(spark, source, files_per_trigger=1), sink, ckpt).awaitTermination()
    for i in (1, 2, 3):
        _write_file(spark, source, i, FILES[i])
    write_tagged_lines(file_line_stream(spark, source, files_per_trigger=1), sink, ckpt).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    assert sorted((r.received_at, r.value) for r in rows) == sorted(x for f in FILES for x in f)
