import os
import random
import re
import textwrap
from base64 import b64encode
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.benchmark_leaks import benchmark_leaks
from tickloom.llm.bpe import bpe_decode, bpe_encode
from tickloom.llm.license_texts import TEXTS
from tickloom.llm.licenses import find_licenses
from tickloom.llm.perplexity import WINDOW, judge_quality, kneser_ney, least_likely_windows
from tickloom.llm.text_rules import judge_measured, judge_text, learn_bands, measure_text

from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_those_of_the_whole_text(spark, texts, tokenizer_file):
    whole, rng = Tokenizer.from_file(tokenizer_file), random.Random(3)
    pieces = [*" \n\t'ablqjsrevtmd!?é中  　\u0085à", "<|endoftext|>", "'ll", "'re", "  "]
    texts = [*texts.values(), *("".join(rng.choices(pieces, k=12)) for _ in range(3000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    rows = rows.select("k", bpe_encode("text", tokenizer_file).alias("tokens")).select(
        "k", "tokens", bpe_decode("tokens", tokenizer_file).alias("back"))
    for r in rows.collect():
        ids = whole.encode(texts[r.k] or "", add_special_tokens=False).ids
        assert r.tokens == ids
        assert r.back == whole.decode(ids, skip_special_tokens=False) == (texts[r.k] or "")


def test_leaks_equal_those_of_all_windows(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    items = [("a", " ".join(words(texts[1])[10:40]).upper()), ("b", " ".join(words(texts[69])[:13])), ("c", "x y x"),
             ("d", None), ("e", ""), ("b", texts[2]), ("f", "x y " * 9), (None, texts[4][:300])]
    windows = {}
    for name, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(name)
    got = {r.id: r for r in benchmark_leaks(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    found = 0
    for k, text in texts.items():
        w, hit, names = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    names |= windows[tuple(w[i:i + n])]
                    hit |= set(range(i, i + n))
        assert (got[k].n_words, got[k].n_hit, got[k].items) == (len(w), len(hit), sorted(names - {None}))
        assert got[k].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
        assert {i for s in got[k].spans for i in range(s.start, s.end)} == hit
        found += bool(hit)
    assert found > 8 and not got[None].contaminated


def test_no_benchmark_means_no_leaks(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(docs, none).where("n_hit > 0 or contaminated").count() == 0
    assert benchmark_leaks(no_docs, none).count() == 0


def test_probabilities_after_each_context_sum_to_one(spark):
    rng = random.Random(5)
    seen = {(f, rng.choice(b"ab") << 8 | rng.choice(b"abc")): rng.randint(1, 5) for f in (0, 1) for _ in range(12)}
    rows = [(f, h << 8 | w, seen.get((f, h << 8 | w), 0)) for f in (0, 1) for h in b"abz" for w in range(256)]
    got = kneser_ney(spark.createDataFrame(rows, "fold long, sequence long, seen long"), order=2)
    sums = got.groupBy("fold", F.shiftright("sequence", 8)).agg(F.sum(F.exp("log_probability")).alias("p")).collect()
    assert len(sums) == 6 and all(abs(r.p - 1) < 1e-9 for r in sums)


def test_unseen_junk_is_told_from_unseen_prose(spark):
    rng = random.Random(11)
    good = [(k, prose(rng, 120), "en", k < 200) for k in range(300)]
    junk = [(k, prose(rng, 60).upper().replace(" ", "!! "), "en", False) for k in range(300, 330)]
    odd = [(400, None, "en", False), (401, "", None, False), (402, prose(rng, 120), None, False), (None, "x", "en", True)]
    rows = spark.createDataFrame([*good, *junk, *odd], "doc_id long, text string, lang string, trusted boolean")
    got = {r.id: r for r in judge_quality(rows, rows.where("trusted")).collect()}
    assert sum(got[k].kept for k in range(200, 300)) >= 95 and not any(got[k].kept for k in range(300, 330))
    assert got[402].kept and got[400].perplexity is None and not got[400].kept and not got[401].kept and len(got) == 333
    assert all(1 < r.perplexity < 256 ** 2 and log(r.perplexity) > 0 for r in got.values() if r.perplexity)
    assert judge_quality(rows.limit(0), rows.where("trusted")).count() == 0
    assert judge_quality(rows, rows.limit(0)).where("perplexity > 0 and not kept").count() == 0


def test_a_few_odd_words_in_fluent_text_are_found(spark):
    rng = random.Random(12)
    good = [(k, prose(rng, 300), "en", k < 300) for k in range(400)]
    bad = [(k, f"{prose(rng, 150)} XQZ!KWJ {prose(rng, 150)}", "en", False) for k in range(400, 430)]  # made up: a vile word
    rows = spark.createDataFrame([*good, *bad], "doc_id long, text string, lang string, trusted boolean")
    got = {r.id: r for r in judge_quality(rows, rows.where("trusted")).collect()}
    assert sum(got[k].kept for k in range(300, 400)) >= 94 and not any(got[k].kept for k in range(400, 430))


def test_least_likely_windows_equal_a_plain_loop():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 12, 300)
    rows, values = np.concatenate([[0], np.cumsum(lengths)]), -rng.random(lengths.sum())
    got = least_likely_windows(np.concatenate([[0.0], np.cumsum(values)]), rows)
    for a, b, lowest in zip(rows, rows[1:], got):
        n = min(WINDOW, b - a)
        assert abs(lowest - min((values[i:i + n].mean() for i in range(a, b - n + 1) if n), default=0)) < 1e-9
    assert list(least_likely_windows(np.array([0.0, -1, -3]), np.array([0, 2]))) == [-1.5]


def test_rules_equal_plain_counting(docs, texts):
    got = {r.id: r for r in judge_text(docs).collect()}
    for k, text in texts.items():
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        at = {}
        for i in range(len(words) - 2):
            at.setdefault(tuple(words[i:i + 3]), []).append(i)
        again = {j for v in at.values() if len(v) > 1 for i in v for j in (i, i + 1, i + 2)}
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    assert all(got[k].kept for k in range(40)) and not got[60].kept


def test_compression_rejects_repetition_and_noise(spark):
    rng = random.Random(2)
    noise = " ".join("".join(chr(rng.randint(33, 126)) for _ in range(40)) for _ in range(200))  # made up: encoded data
    filler = " ".join("x" * 60 + str(k) for k in range(2000))
    rows = spark.createDataFrame([(1, noise), (2, filler), (3, prose(rng, 2000))], "doc_id long, text string")
    got = {r.id: (r.base_failed, r.kept) for r in judge_text(rows).collect()}
    assert got == {1: (False, False), 2: (False, False), 3: (False, True)}


def test_junk_at_the_end_of_a_text_counts(spark):
    rng = random.Random(4)
    text, long = prose(rng, 800), prose(rng, 4000)
    junk = (prose(rng, 12) + "\n") * 200  # made up: one line again and again
    encoded = b64encode(rng.randbytes(3000)).decode()  # made up: encoded data
    cases = [(text[:4096] + junk[:3900], False), (text[:900] + junk[:500], False), (long[:8200] + junk[:4000], False),
             (text[:2000] + " " + encoded[:1500], False), (long[:16000] + junk[:3900], True), (text[:1400], True), (long[:12287], True)]
    rows = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.id: r for r in judge_text(rows).collect()}
    assert [got[k].kept for k in range(len(cases))] == [kept for _, kept in cases]
    assert got[4].bad_chunks == (19900 - 16384) / 19900 and got[5].bad_chunks == got[6].bad_chunks == 0


def test_licences_at_their_best_line(spark, no_docs):
    rows = spark.createDataFrame([
        (1, "Some prose here.\nReleased under the MIT license"), (2, "licensed under the APACHE License, version 2.0."),
        (3, "We like the MIT library and its licensed books."), (4, None), (5, ""), (6, "MIT"),
        (7, "Released under the\nMIT License."), (None, "Licensed under CC BY-NC 4.0.")], "doc_id long, text string")
    got = {(r.id, r.license, r.line) for r in find_licenses(rows).collect()}
    assert got == {(1, "MIT", 2), (2, "Apache-2.0", 0), (7, "MIT", 0), (None, "CC-BY-NC-4.0", 0)}
    assert find_licenses(no_docs).count() == 0


def test_licences_wrapped_and_inside_paragraphs(spark):
    rng, texts = random.Random(6), dict(TEXTS)
    header = next(t for n, t in TEXTS if n == "GPL-2.0")
    inside = lambda t: f"{prose(rng, 900)}\n{prose(rng, 40)} {t} {prose(rng, 700)}"
    wrap = lambda t: "Some code\n\n" + "\n".join(f" * {x}" for x in textwrap.wrap(t, 60)) + f"\n{prose(rng, 200)}"
    both = f"{prose(rng, 50)} Released under the MIT License. {prose(rng, 50)} Licensed under the Apache License, Version 2.0. {prose(rng, 9)}"
    cases = [(wrap(texts["MIT"]), {("MIT", 3)}), (inside(texts["MIT"]), {("MIT", 2)}), (wrap(header), {("GPL-2.0", 3)}),
             (wrap(texts["BSD-3-Clause"]), {("BSD-3-Clause", 3)}), (inside(texts["BSD-2-Clause"]), {("BSD-2-Clause", 2)}),
             (both, {("MIT", 1), ("Apache-2.0", 1)}), (inside("We like the MIT library and its licensed books."), set())]
    rows = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = find_licenses(rows).collect()
    assert [{(r.license, r.line) for r in got if r.id == k} for k in range(len(cases))] == [found for _, found in cases]


def test_bands_learned_from_good_texts_reject_poor_ones(spark):
    rnd = random.Random(4)

    def text(words, n):
        return " ".join(rnd.choice(words) for _ in range(n))

    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rnd.choices(letters, k=rnd.randint(2, 9))) for _ in range(2000)]
    poor = ["".join(rnd.choices("ab", k=rnd.randint(4, 9))) for _ in range(2000)]  # made-up junk of two letters
    known = spark.createDataFrame([(i, text(words, rnd.randint(180, 300))) for i in range(120)] + [(900, None), (901, "")], "doc_id long, text string")
    bands = learn_bands(measure_text(known)).collect()
    assert bands and all(b.spread > 0 for b in bands)
    new = [text(words, 250) for _ in range(40)] + [text(poor, 250) for _ in range(10)] + [text(words, 4000), None, ""]
    docs = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    got = {r.id: r.kept for r in judge_measured(measure_text(docs), learn_bands(measure_text(known))).collect()}
    assert [got[i] for i in range(len(new))] == [True] * 40 + [False] * 10 + [True, False, False]  # no band for 4000 words
    assert learn_bands(measure_text(known.limit(0))).isEmpty()
