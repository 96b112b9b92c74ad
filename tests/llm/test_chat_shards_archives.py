from collections import Counter

import pytest
import zstandard

from tickloom.llm.chat import whole_conversations
from tickloom.llm.shards import fill_table, place_on_shards
from tickloom.llm.warc import frames_of, read_archives, read_record, write_archives

TURNS = "conv_id long, turn long, role string, text string, block string"


def test_only_the_longest_log_of_a_conversation_stays(spark):
    # Made-up chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    logs = {1: talk[:2], 2: talk, 3: talk[:3], 4: talk, 5: [("user", "hi"), ("assistant", "hey")], 6: [("user", "hi")]}
    logs[7] = [("user", f"turn {k}") for k in range(600)]
    rows = [(c, t, r, x, "b") for c, turns in logs.items() for t, (r, x) in enumerate(turns)]
    rows += [rows[0], (None, 1, "user", "x", "b"), (9, None, "user", "x", "b")]
    got = {(r.conversation, r.part): r for r in whole_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(got) == {(2, 0), (5, 0), (7, 0), (7, 1), (7, 2)} and got[7, 2].n_turns == 88
    assert got[2, 0].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                              "<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\nbye<|im_end|>")
    assert whole_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_slots_are_even_and_stable():
    names = tuple(f"s{k}" for k in range(10))
    before, after = fill_table(names, 1009), fill_table(names[:9], 1009)
    assert set(Counter(before).values()) == {100, 101}
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 100
    with pytest.raises(ValueError):
        fill_table(names, 1000)


def test_rows_with_a_key_share_its_shard(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, null, id % 500) as key", "id", "'x' as shard")
    got = place_on_shards(rows, "key", ("a", "b", "c"), 101).collect()
    assert len(got) == 3000 and set(got[0].asDict()) == {"key", "id", "slot", "shard"}
    assert len({(r.key, r.shard) for r in got if r.key is not None}) == len({r.key for r in got} - {None})
    assert min(Counter(r.shard for r in got if r.key is None).values()) > 250
    assert place_on_shards(rows.limit(0), "key").count() == 0


def test_archives_read_back_whole(spark, tmp_path):
    page = "<html>é" + "text " * 300
    pages = {k: page if k % 10 == 0 else f"{page}{k}" * (k % 3) for k in range(400)} | {400: None, 401: "short", 402: "short"}
    rows = [(k, f"http://example.org/a b\n{k}" if k % 2 else None, h, "t") for k, h in pages.items()] + [(None, "u", "x", "t")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, type string").repartition(2), str(tmp_path / "a"))
    got = {r.record: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(got) == len(pages) and not any(r.error for r in got.values())
    for k, html in pages.items():
        r, payload = got[f"urn:page:{k}"], (html or "").encode()
        last = max(j for j, h in pages.items() if h == html) if len(payload) >= 1000 else k
        assert (r.type, r.refers_to) == (("response", None) if last == k else ("revisit", f"urn:page:{last}"))
        assert r.payload_bytes == len(payload) and bytes(r.payload) == (payload if last == k else b"")
    files = [p.read_bytes() for p in (tmp_path / "a").glob("part-*")]
    assert sum(len(list(frames_of(f))) for f in files) == len(pages)
    assert any(f[:4] == (0x184D2A5D).to_bytes(4, "little") for f in files)


def test_broken_archives_are_told(spark, tmp_path):
    # Records and files deliberately broken for the test.
    good = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
            b"WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\nContent-Length: 19\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\r\n\r\n")
    assert read_record(good).get("error") is None
    assert "length" in read_record(good[:-1])["error"] and "header" in read_record(b"junk")["error"]
    assert "digest" in read_record(good.replace(b"3I42", b"4I42"))["error"]
    packed = zstandard.compress(good)
    (tmp_path / "x").write_bytes(packed + packed[:-5])
    (tmp_path / "y").write_bytes(b"no frame at all")
    rows = read_archives(spark, str(tmp_path)).collect()
    assert sorted(r.error is None for r in rows) == [False, False, True]
