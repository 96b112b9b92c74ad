"""Perplexities against a plain Kneser-Ney model, and rows that repeat an id."""

from collections import Counter, defaultdict
from math import exp, log

import pytest

from tickloom.llm.perplexity import ORDER, judge_quality


def sequences(text):
    data = b"\xff" * (ORDER - 1) + (text or "").encode()
    return [data[i:i + ORDER] for i in range(len(data) - ORDER + 1)]


def plain_model(seen):
    """Probability of a sequence's last byte after the others, from counts of whole sequences."""
    levels = [seen]
    while len(levels) < ORDER:
        levels.append(Counter(s[1:] for s in levels[-1]))
    details = []
    for counts in reversed(levels):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else None
        cuts = [min(max(k - (k + 1) * y * n[k + 1] / n[k] if y is not None and n[k] else 0.5 * k, 0.1 * k), 0.95 * k) for k in (1, 2, 3)]
        total, held = defaultdict(int), defaultdict(float)
        for s, c in counts.items():
            total[s[:-1]] += c
            held[s[:-1]] += cuts[min(c, 3) - 1]
        details.append((counts, cuts, total, held))

    def probability(s):
        p = 1 / 256
        for n, (counts, cuts, total, held) in enumerate(details, start=1):
            part = s[-n:]
            c, t = counts.get(part, 0), total.get(part[:-1], 0)
            if t:
                p = ((c - cuts[min(c, 3) - 1]) if c else 0) / t + held[part[:-1]] / t * p
        return p
    return probability


def test_perplexities_equal_those_of_a_plain_model(docs, texts):
    trusted = [k for k in texts if k < 45 or k == 65]
    models = []
    for fold in (0, 1):  # documents of one fold are judged by the other
        models.append(plain_model(Counter(s for k in trusted if k // 7 % 2 != fold for s in sequences(texts[k]))))
    got = {r.id: r for r in judge_quality(docs, docs.where(docs.doc_id.isin(trusted))).collect()}
    assert set(got) == set(texts)
    for k, text in texts.items():
        logs = [log(models[k // 7 % 2](s)) for s in sequences(text)]
        assert got[k].n_bytes == len(logs)
        assert got[k].perplexity == (pytest.approx(exp(-sum(logs) / len(logs)), rel=1e-4) if logs else None)


def test_rows_that_repeat_an_id_are_judged_one_by_one(spark):
    rows = spark.createDataFrame([(1, "one text", "en"), (1, "another text", "de"), (1, "one text", "en"), (2, "more", None)],
                                 "doc_id long, text string, lang string")
    got = judge_quality(rows, rows.where("doc_id = 2")).collect()
    assert sorted((r.id, r.language or "", r.n_bytes) for r in got) == [(1, "de", 12), (1, "en", 8), (1, "en", 8), (2, "", 4)]
