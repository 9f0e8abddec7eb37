"""The stored tables' queries on small tables, compared column by column with plain versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from memberlens.llm import queries
from memberlens.llm.byte_pairs import SPLIT

BLANK = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs():
    # made-up documents: prose of two languages, copies, shared lines, odd white space and personal data
    rng = random.Random(3)
    words = {"en": "the and house of water with from time people very".split(), "de": "der und haus von wasser mit aus zeit leute sehr".split()}
    line = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(rng.randint(1, 14))) + "."
    rows = []
    for i in range(160):
        lang = rng.choice(["en", "de"])
        rows.append((i * 3, "\n".join(line(lang) for _ in range(rng.randint(1, 8))), lang, rng.choice(["a", "b", None])))
    shared = ["  Share THIS page\t", "share this page"]
    rows += [(1000 + i, f"{line('en')}\n{shared[i % 2]}\n\n{line('en')}", None, "c") for i in range(12)]
    rows += [(2000, None, "en", "a"), (2001, "", None, None), (2002, " \n\t", "en", "b"), (2003, "1234 !?", "de", "b"), (2004, "mail me at someone@example.com please " * 9, "en", "b")]
    rows += [(3000 + i, rows[5][1], "en", "a") for i in range(5)] + [(3010, rows[5][1].upper(), "en", "a"), (3011, "x" * 300_000 + " #end", "en", "a")]
    return rows


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{folder}/documents.parquet")
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in np.float32(rng.normal(size=8) * 0.2)]) for i in range(0, 900, 4)]
    vectors += [(901, vectors[0][1]), (902, None), (903, [float("nan")] * 8), (1000, [None] + [0.5] * 7)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    big = "<article><h1>Title</h1><p>" + "A sentence of the page, and some more words. " * 30 + "</p></article>"
    pages = [(1, "http://a.example/", big), (2, "http://b.example/", big), (5, None, big), (3, "http://c.example/", "short"), (4, "http://d.example/", "short"), (6, "x", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, vectors, pages


def rows(df, columns):
    assert df.columns[: len(columns.split())] == columns.split()
    return {r[0]: tuple(r)[1 : len(columns.split())] for r in df.collect()}


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def finite(vectors):
    return {i: v for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v)}


def test_similar_vectors(spark, tables):
    folder, vectors, _ = tables
    whole = {i: [int(np.floor(x * 1024)) for x in map(float, v)] for i, v in finite(vectors).items()}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])]
    df = queries.similar_vectors(spark, folder)
    assert df.columns[:4] == ["query_id", "rank", "vec_id", "score"] and sorted(tuple(r)[:4] for r in df.collect()) == sorted(want)


def test_archived_pages(spark, tables):
    folder, _, pages = tables
    latest = {html: max(i for i, _, h in pages if h == html) for _, _, html in pages if html and len(html) >= 1000}
    want = {}
    for i, _, html in pages:
        first = latest.get(html, i)
        data = (html or "").encode()
        want[i] = (len(data), hashlib.sha1(data).hexdigest(), *(("response", None) if first == i else ("revisit", first)))
    assert rows(queries.archived_pages(spark, folder), "page_id payload_bytes payload_digest record_type refers_to") == want


def test_encoded_documents(spark, tables, docs):
    vocabulary = queries.read_vocabulary(spark)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
    want = {}
    for i, text, *_ in docs:
        ids = plain.encode(text or "", disallowed_special=())
        want[i] = (len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))
    assert rows(queries.encoded_documents(spark, tables[0]), "doc_id n_tokens ids_sha256 decoded_sha256") == want


def test_near_duplicate_documents(spark, tables, docs):
    prints = {}
    for i, text, *_ in docs:
        words = re.findall(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        bits = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
        prints[i] = sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))
    least = {i: i for i in prints}
    while True:
        now = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if now == least:
            break
        least = now
    assert rows(queries.near_duplicate_documents(spark, tables[0]), "doc_id fingerprint component_id") == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}


def test_page_texts(spark, tables):
    folder, _, pages = tables
    found = rows(queries.page_texts(spark, folder), "page_id url text n_chars")
    article = "Title\n" + ("A sentence of the page, and some more words. " * 30).strip()
    for i, url, html in pages:
        assert found[i][0] == url and found[i][2] == len(found[i][1])
        assert found[i][1] == (article if html and len(html) > 1000 else found[i][1] if html else "")


def test_documents_without_repeated_lines(spark, tables, docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = Counter(k for _, text, *_ in docs for k in {key(x) for x in (text or "").split("\n")})
    want = {}
    for i, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or holders[key(x)] < 10]
        want[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert sum(n for _, n, _ in want.values()) >= 12
    assert rows(queries.documents_without_repeated_lines(spark, tables[0]), "doc_id n_lines n_dropped kept_sha256") == want


def test_document_quality(spark, tables, docs):
    found = rows(queries.document_quality(spark, tables[0]).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"), "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept")
    for i, text, *_ in docs:
        words, lines = re.findall(BLANK, text or ""), (text or "").split("\n")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + d for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for d in range(8)}
        twice = sum(bool(re.search(BLANK, x)) and x in lines[:k] for k, x in enumerate(lines))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert found[i][:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), twice, len(repeated), failed)
        assert not (failed and found[i][6])


def test_document_languages(spark, tables, docs):
    found = rows(queries.document_languages(spark, tables[0]), "doc_id held_out lang_pred score")
    right = n = 0
    for i, text, lang, _ in docs:
        held_out, guess, score = found[i]
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1
        assert (guess == "und") == (not re.search(r"[^\W\d_]", text or "")) and guess in ("en", "de", "und")
        if held_out and lang and i < 1000:
            right, n = right + (guess == lang), n + 1
    assert n > 20 and right / n > 0.95


def test_packed_documents(spark, tables, docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, *_ in docs}
    df = queries.packed_documents(spark, tables[0])
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in df.select(columns).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, size in [*((pieces[i], len(x)) for i, x in ids.items()), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == size if size else end <= 1024
    assert len(sequences) <= sum(map(len, ids.values())) / 1024 * 1.005 + 1


def test_pseudonymized_documents(spark, tables, docs):
    found = {r.doc_id: r.text for r in queries.pseudonymized_documents(spark, tables[0]).collect()}
    for i, text, *_ in docs:
        assert "someone@example.com" not in (found[i] or "") if i == 2004 else (found[i] or "") == (text or "")


def test_whitened_vectors(spark, tables):
    folder, vectors, _ = tables
    steps = {i: np.floor(np.array(v, float) * 64).astype(int) + 1_000_000 for i, v in finite(vectors).items()}
    matrix = np.array(list(steps.values()))
    n, sums = len(matrix), matrix.sum(axis=0)
    centred = matrix - matrix.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = {(r.vec_id, r.component): r for r in queries.whitened_vectors(spark, folder).collect()}
    assert len(found) == 8 * n
    for k, (value, axis) in enumerate(zip(values[::-1], axes.T[::-1]), 1):
        want = centred @ axis / np.sqrt(value)
        got = np.array([found[i, k].whitened for i in steps])
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-8)
        assert found[0, k].explained == pytest.approx(value / values.sum()) and found[0, k].identity_error < 1e-9
    assert all(found[i, 1].deviation == ((n * v - sums) ** 2).sum() and found[i, 1].n == n for i, v in steps.items())


def test_mixed_documents(spark, tables, docs):
    df = queries.mixed_documents(spark, tables[0])
    found = rows(df, "doc_id size source_size target taken")
    words, source_of = {i: len(re.findall(BLANK, t or "")) for i, t, *_ in docs}, {i: s for i, _, _, s in docs}
    sizes, taken = Counter(), Counter()
    for i, n in words.items():
        sizes[source_of[i]] += n
        taken[source_of[i]] += found[i][3]
        assert found[i][0] == n and 0 <= found[i][3] <= 3 * n
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: k % 3 + 1 for k, s in enumerate(order)}
    level = max(np.linspace(0, sum(sizes.values()), 200_001), key=lambda x: -abs(sum(min(3 * sizes[s], x * weights[s]) for s in order) - sum(sizes.values())))
    for i in words:
        s = source_of[i]
        assert found[i][1] == sizes[s] and found[i][2] == pytest.approx(min(3 * sizes[s], level * weights[s]), rel=1e-3)
        assert abs(taken[s] - found[i][2]) <= 30
    assert rows(queries.mixed_documents(spark, tables[0]), "doc_id size source_size target taken") == found
