import pyarrow as pa

from memberlens.llm.batches import append_columns, slices


def test_slices_keep_every_row_and_never_cut_a_text():
    batch = pa.RecordBatch.from_pydict({"t": ["a" * 9, None, "", "b" * 50, "c"]})
    parts = list(slices(batch, "t", 10))
    assert [r for p in parts for r in p.to_pydict()["t"]] == batch.to_pydict()["t"]
    assert len(parts) > 1


def test_added_column_replaces_one_of_its_name(spark):
    df = spark.createDataFrame([("ab", 1, "x"), (None, 2, "y")], "text string, Size int, other string")
    start = lambda: lambda batch: [pa.array([len(t or "") for t in batch.column("text").to_pylist()], pa.int64())]
    out = append_columns(df, "text", "size long", start)
    assert out.columns == ["text", "other", "size"]
    assert sorted(out.collect(), key=lambda r: r["size"]) == [(None, "y", 0), ("ab", "x", 2)]
