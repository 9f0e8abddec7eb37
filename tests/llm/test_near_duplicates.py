import random

import numpy as np
import xxhash

from memberlens.llm import components
from memberlens.llm.components import add_group_minimum, connected_components
from memberlens.llm.near_duplicates import _link, fingerprint, keep_one_of_each_group, link_fingerprints, near_duplicate_groups


def groups(nodes, links):
    """Connected components by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def close_pairs(prints, bits):
    return [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits]


def test_fingerprint_counts_every_shingle():
    text = "One  two\tTHREE four five one two three four".encode()
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 4) == want
    assert fingerprint(b"One two", 4) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(b" \t", 4) == 0


def cluster(rng, center, size, flips):
    return {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips))) for _ in range(size)}


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    prints = {0, 1, 2**63} | {rng.getrandbits(64) for _ in range(60)}
    for _ in range(25):
        prints |= cluster(rng, rng.getrandbits(64), 6, 5)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "p long")
    want = groups(signed, close_pairs(signed, 4))
    for prefix_bits in (None, 9):
        found = {r["node"]: r["component"] for r in connected_components(link_fingerprints(rows, 4, prefix_bits)).collect()}
        assert {p: found.get(p, p) for p in signed} == want


def test_a_dense_group_is_split_by_further_bits():
    rng = random.Random(4)
    prints = np.array(sorted(cluster(rng, rng.getrandbits(64), 1500, 6)), np.uint64)
    roots = np.arange(len(prints))
    _link(prints, roots.copy(), np.full(len(prints), 2), 64, roots, {})
    apart = np.bitwise_count(prints[:, None] ^ prints)
    want = groups(range(len(prints)), np.argwhere(np.triu(apart <= 4, 1)).tolist())
    assert roots.tolist() == [want[i] for i in range(len(prints))]


def test_long_chains_become_one_component(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, 2), (2, 1), (5, 5), (9, 7), (9, 8)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 100 for i in range(100, 161)}, 1: 1, 2: 1, 7: 7, 8: 7, 9: 7}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def documents(rng):
    base = [rng.choice("abcdefgh") * rng.randint(1, 5) + str(rng.randint(0, 999)) for _ in range(300)]
    near = [*base[:150], "changed", *base[151:]]
    other = [f"w{i}" for i in range(50)]
    texts = {7: base, 5: near, 9: base, 20: other, None: other, 3: ["w0"], 30: []}
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    return rows + [(31, None), (9, " ".join(base)), (40, "long " * 50_000)]


def test_groups_and_the_documents_kept(spark):
    rows = documents(random.Random(5))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert found == {7: 5, 5: 5, 9: 5, 20: 20, None: 20, 3: 3, 30: 30, 31: 30, 40: 40}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 20, 30, 40]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_minimum_of_large_groups(spark, monkeypatch):
    monkeypatch.setattr(components, "_LARGE", 5)
    rows = [(g, None if g == 4 else 100 * g - i) for g in range(6) for i in range(3 * g)]
    found = add_group_minimum(spark.createDataFrame(rows, "g long, v long"), "g", "v", "least").collect()
    least = lambda g: min((v for h, v in rows if h == g and v is not None), default=None)
    key = lambda r: (r[0], r[1] or 0)
    assert sorted(map(tuple, found), key=key) == sorted(((g, v, least(g)) for g, v in rows), key=key)


def test_components_with_hot_nodes(spark, monkeypatch):
    monkeypatch.setattr(components, "_LARGE", 5)
    rng = random.Random(8)
    links = [(7, n) for n in range(100, 160)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)] + [(n, n + 1) for n in range(300, 330)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == groups(nodes, [x for x in links if x[0] != x[1]])
