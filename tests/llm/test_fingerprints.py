import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash

from tests.llm.test_duplicates import smallest_reachable
from tickloom.llm import fingerprints
from tickloom.llm.fingerprints import _deal, _search, fingerprint_groups, grow_tree, similar_fingerprints


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64(b" ".join(words[i:i + 3]), seed=42).intdigest() for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near(values):
    values = sorted(values)
    return [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= 2]


@pytest.fixture(params=[256, 4])
def leaf(request, monkeypatch):
    """Small leaves make deep trees and many shards."""
    monkeypatch.setattr(fingerprints, "LEAF", request.param)


def test_groups_equal_those_of_all_pairs(docs, texts, leaf):
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert len(links) > 5
    want = smallest_reachable(prints, links)
    got = {r.id: (r.fingerprint % 2 ** 64, r.component_id) for r in fingerprint_groups(docs).collect()}
    assert got == {k: (prints[k], want[k]) for k in texts}


def test_tree_finds_every_pair_of_crowded_and_random_fingerprints(leaf):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(1500)}
    for start in rng.sample(sorted(values), 30):
        for _ in range(60):
            start ^= 1 << rng.randrange(64)
            values.add(start)
    values = sorted(values)
    points = np.array(values, np.uint64)
    tree = grow_tree(np.random.default_rng(1).permutation(points)[:800], 20, 2)
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(len(values)), pa.int64()), "fingerprint": pa.array(points.view(np.int64))})
    dealt = pa.Table.from_batches(_deal(tree, 2)([batch]))
    assert dealt.filter(dealt["home"])["id"].to_numpy().size == len(values) and len(set(dealt["shard"].to_pylist())) == 20
    links = []
    for shard in range(20):
        found = _search(2)(dealt.filter(pc.equal(dealt["shard"], shard)))
        links += zip(found["a"].to_pylist(), found["b"].to_pylist())
    number = {v: i for i, v in enumerate(values)}
    pairs = [(number[a], number[b]) for a, b in near(values)]
    assert len(pairs) > 1500
    assert smallest_reachable(range(len(values)), links) == smallest_reachable(range(len(values)), pairs)


def test_long_texts_are_read_in_pieces(monkeypatch, texts):
    monkeypatch.setattr(fingerprints, "PIECE", 50)
    for text in texts.values():
        assert fingerprints.fingerprint((text or "").encode(), 3) % 2 ** 64 == plain_fingerprint(text)


def test_no_documents_have_no_groups(no_docs):
    assert fingerprint_groups(no_docs).count() == 0


def test_stored_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = smallest_reachable(prints, links)
    rows = similar_fingerprints(spark, sf0001).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {k: (f"{prints[k]:016x}", want[k]) for k in texts}
