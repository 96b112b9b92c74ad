import hashlib

import numpy as np
from pyspark.sql import functions as F

from tickloom.llm.fill_in_middle import COUNTED_AT_ONCE, byte_offset, code_points, fill_in_middle, middle_filling, restored_text


def expected(doc_id, text):
    text = text or ""
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark, docs, texts):
    more = {200: "before <S> after", 201: "€uro 😀 " * 9, 202: "é" * 100_000 + "end", 203: "one"}
    extra = spark.createDataFrame([(k, t, None, None, None, None) for k, t in more.items()] * 2, docs.schema)
    made = fill_in_middle(docs.unionByName(extra)).withColumn("restored", restored_text("output", "form")).collect()
    texts = texts | more
    assert len(made) == len(texts) + len(more) + 1
    forms = set()
    for r in made:
        if r.id is None:
            assert (r.form, r.output) == ("plain", "no id")
            continue
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.id, texts[r.id])
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored == (texts[r.id] or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_offsets_of_code_points_across_blocks():
    text = "aé€😀" * 20_000
    data = np.frombuffer(text.encode(), np.uint8)
    counts = code_points(data)
    assert counts[-1] == len(text) and len(data) > 2 * COUNTED_AT_ONCE
    for n in [0, 1, 5, 26_214, 26_215, 50_000, len(text) - 1, len(text)]:
        assert byte_offset(data, counts, n) == len(text[:n].encode())


def test_no_documents_are_cut(no_docs):
    assert fill_in_middle(no_docs).count() == 0


def test_digests_of_stored_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = middle_filling(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *facts, output = expected(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == facts
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_share_of_forms_follows_the_parameters(spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("some text to cut").alias("text"))
    counts = {r.form: r["count"] for r in fill_in_middle(many, plain_percent=50, suffix_first_percent=50).groupBy("form").count().collect()}
    assert 1350 < counts["plain"] < 1650 and 600 < counts["psm"] < 900 and 600 < counts["spm"] < 900
