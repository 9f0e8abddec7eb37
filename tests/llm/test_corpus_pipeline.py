import random

import corpus_pipeline


def text(rng, n):
    return " ".join(rng.choice(["the", "and", "of"]) if rng.random() < 0.3 else "".join(rng.choice("abdeilmnorst") for _ in range(6)) for _ in range(n))


def test_all_stages(spark, tmp_path):
    rng = random.Random(11)
    own = [text(rng, 120) for _ in range(30)]
    rows = [(i, f"{t}\nShared footer line" if i < 15 else t, "en", "s", len(t)) for i, t in enumerate(own)]
    rows += [(100, own[20], "en", "s", 1), (101, own[21] + " end", None, None, None), (102, None, "en", "s", 0), (103, "12 !", "en", "s", 4), (None, text(rng, 100), "en", "s", 9)]
    rows += [(29, own[29], "en", "s", len(own[29]))]
    # An address made up for the test.
    rows += [(104, text(rng, 60) + " 10.1.2.3 " + text(rng, 60), "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.names == before.schema.names
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert docs.count() <= before.count()
    assert set(range(30)) | {100, 101, 104, None} == set(seen["language identification"])
    assert not any("Shared" in t for t in seen["line deduplication"].values())
    assert set(range(30)) | {104, None} == set(seen["near-duplicate removal"])
    assert "10.1.2.3" not in seen["pseudonyms"][104]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(seen["pseudonyms"])
    assert docs.count() == 32


def test_every_document_with_a_letter_is_kept(spark, tmp_path):
    schema = "doc_id long, text string, lang string"
    # "same" is as likely in one language as in the other.
    texts = ["same", "same one", "same two", "é", "12 ² !", "", None]
    for labels in (["aa", "aa", "bb"], ["und", "aa", "bb"], []):
        docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(zip(texts, [None, *labels, *[None] * 7]))], schema)
        kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 3}
