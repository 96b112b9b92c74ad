import random

from tickloom.llm import near_duplicates
from tickloom.llm.components import connected_components
from tickloom.llm.near_duplicates import fewest_matches, near_duplicate_groups
from tickloom.llm.repeated_passages import remove_repeated_passages


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)]
    links += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)] + [(5, 5)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({x for link in links for x in link}, links)
    assert got == {k: v for k, v in want.items() if any(k in link and link[0] != link[1] for link in links)}


def test_fewest_matches_rise_with_the_number_compared():
    limits = fewest_matches(0.8, 1e-6)
    assert [n for n, _ in limits] == [32, 64, 96, 128, 160]
    assert all(0 < m < 0.8 * n for n, m in limits) and limits == sorted(limits, key=lambda x: x[1])


def test_groups_equal_those_of_all_pairs(docs, texts):
    for size in (2, 5):
        sets = {k: shingles(t, size) for k, t in texts.items()}
        links = [(a, b) for a in sets for b in sets
                 if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = smallest_reachable(sets, links)
        assert len(links) > 12
        got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, shingle_words=size).collect()}
        assert got == {k: (len(sets[k]), want[k], want[k] == k) for k in sets}


def test_no_documents_make_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0


def test_repeated_bytes_are_those_an_earlier_document_holds(docs, texts):
    first, want = {}, {}
    for k in sorted(texts):
        text = (texts[k] or "").encode()
        covered = bytearray(len(text))
        for p in range(len(text) - 49):
            if first.setdefault(text[p:p + 50], k) < k:
                covered[p:p + 50] = b"\1" * 50
        want[k] = bytes(b for b, c in zip(text, covered) if not c), sum(covered)
    rows = remove_repeated_passages(docs).collect()
    got = {r.doc_id: (bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in rows}
    assert got.pop(None) == (b"no id", 0)
    assert got == want and sum(n for _, n in want.values()) > 3000
    assert rows[0].block == 1 or rows[0].doc_id is None


def test_rounds_and_blocks_find_the_same_groups(docs, monkeypatch):
    def groups():
        return sorted(near_duplicate_groups(docs, shingle_words=2).select("id", "component_id").collect())

    want = groups()
    for name, value in (("FULL", 0), ("MINORS", 1), ("OTHERS", 2)):
        monkeypatch.setattr(near_duplicates, name, value)
    assert groups() == want


def test_repeated_ids_share_a_group(spark):
    rows = [(1, "one two three four"), (5, "one two three four"), (5, "five six seven eight"), (9, "five six seven eight"), (7, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.component_id) for r in found) == [(1, 1), (5, 1), (5, 1), (7, 7), (9, 1)]
