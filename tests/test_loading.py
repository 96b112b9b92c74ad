import base64
import io
import os
import zipfile
from datetime import date, timedelta

from pyspark.sql import functions as F

from tickloom.operators import bars as B
from tickloom.operators import store as S
from tickloom.operators.ranges import merged_ranges
from tickloom.plans import loading_jobs as J
from tickloom.session import new_work_dir
from tickloom.sources import landed as L
from tickloom.sources.tables import KLINE_COLUMNS, KLINE_SCHEMA, TRADE_COLUMNS, read_klines, read_table, read_trades


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_rebuild_equals_full_rebuild(spark, sf001):
    got = J.rebuild_range(spark, sf001)
    full = B.minute_bars(J.upsert_trades(spark, sf001)).select(
        "symbol", "minute_ts", *B.PRICE_AGGS, *[F.col(f"cvd_{k}") for k in B.CVD_AGGS])
    assert _rows(got, got.columns) == _rows(full, got.columns)


def test_upsert_is_idempotent_and_archive_wins(spark, sf0001):
    store = S.TradeStore(read_trades(spark, sf0001), os.path.join(new_work_dir(spark, "t"), "trades"))
    inc = J.archive_incoming(read_table(spark, sf0001, "trade_archive"))
    count = store.upsert(inc, 1)
    assert count == inc.count() == store.loads().first().n_rows
    once = _rows(store.read(), TRADE_COLUMNS)
    store.upsert(inc, 1)
    assert _rows(store.read(), TRADE_COLUMNS) == once
    store.upsert(inc, 2)
    assert _rows(store.read(), TRADE_COLUMNS) == once and store.changes.read(2).isEmpty()
    arch = L.archive_trades(read_table(spark, sf0001, "trade_archive"))
    last = S.keep_last(arch, ["symbol", "trade_id"], F.struct("archive", "line_no"))
    stored = {(r.symbol, r.trade_id): r for r in store.read().collect()}
    for r in last.collect():
        s = stored[(r.symbol, r.trade_id)]
        assert (s.price, s.qty, s.ts_ms, s.is_buyer_maker) == (r.price, r.qty, r.ts_ms, r.is_buyer_maker)
    assert len(stored) == len(once)


TRADES = "symbol string, trade_id long, price double, qty double, ts_ms long, is_buyer_maker boolean"
DAY = 86_400_000


def _check_bars(bars):
    """Bars and carry equal those built anew from the stored trades."""
    full = B.minute_bars(bars.store.read())
    cols = ["symbol", "minute_ts", *B.PRICE_AGGS, *(f"cvd_{k}" for k in B.CVD_AGGS)]
    assert _rows(bars.read(), cols) == _rows(full, cols) != []
    carry = ["symbol", "last_cvd", "last_ts_ms"]
    assert _rows(bars.carry(), carry) == _rows(B.cvd_state(bars.store.read()), carry)


def test_moved_trade_leaves_no_copy(spark):
    base = spark.createDataFrame([("A", 1, 10.0, 1.0, 5, False), ("A", 2, 11.0, 2.0, DAY, True), ("A", 3, 12.0, 4.0, 3 * DAY, False),
                                  ("B", 2, 1.0, 1.0, 7, False)], TRADES)
    work = new_work_dir(spark, "t")
    bars = S.BarTable(S.TradeStore(base, f"{work}/trades"), f"{work}/bars").create()
    _check_bars(bars)
    moved = spark.createDataFrame([("A", 2, 11.0, 2.0, 2 * DAY, True)], TRADES).select("*", *S.precedence(1))
    assert bars.load(moved, 1) == 1
    assert [r.ts_ms for r in bars.store.read().where("symbol = 'A'").orderBy("trade_id").collect()] == [5, 2 * DAY, 3 * DAY]
    _check_bars(bars)
    older = spark.createDataFrame([("A", 2, 9.0, 9.0, DAY, True), (None, 2, 9.0, 9.0, DAY, True)], TRADES).select("*", *S.precedence(0))
    bars.load(older, 2)  # a source of lower precedence changes nothing
    bars.load(older.limit(0), 3)
    assert bars.store.changes.read(2).isEmpty() and bars.store.read().count() == 4
    _check_bars(bars)


def test_carry_falls_back_when_the_last_trade_moves(spark):
    base = spark.createDataFrame([("A", 1, 10.0, 1.0, 5, False), ("A", 2, 11.0, 2.0, DAY, True), ("A", 3, 12.0, 4.0, 3 * DAY, False),
                                  ("B", 2, 1.0, 1.0, 7, False)], TRADES)
    work = new_work_dir(spark, "t")
    bars = S.BarTable(S.TradeStore(base, f"{work}/trades"), f"{work}/bars").create()
    earlier = spark.createDataFrame([("A", 3, 12.0, 8.0, 6, False), ("C", 1, 5.0, 1.0, DAY, True)], TRADES).select("*", *S.precedence(1))
    bars.load(earlier, 1)
    assert _rows(bars.carry(), ["symbol", "last_cvd", "last_ts_ms"]) == [("A", 7.0, DAY), ("B", 1.0, 7), ("C", -1.0, DAY)]
    recent = bars.read_since(spark.createDataFrame([("A", DAY), ("C", 0)], "symbol string, start_ts long"))
    assert _rows(recent, recent.columns) == _rows(bars.read().where(f"minute_ts >= {DAY}"), recent.columns) != []


def _zip(*members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for k, member in enumerate(members):
            archive.writestr(f"{k}.csv", member)
    return out.getvalue()


def test_zip_files_are_loaded_and_damaged_ones_reported(spark):
    # made-up files for the test: good, corrected, cut in half, without members, empty, a column short
    head = b"aggTradeId,price,qty,firstTradeId,lastTradeId,timestamp,isBuyerMaker\r\n"
    good = _zip(head + b"1,10,1,1,1,60000,True\r\n2,11,1,1,1,120000,no\r\n3,11,1,1,1,1200", b"a note")
    files = [good, _zip(head + b"2,12,3,1,1,%d,1\n" % DAY), good[:len(good) // 2], _zip(), _zip(b""), _zip(b"aggTradeId,price\n1,2\n")]
    files = spark.createDataFrame([(k, f"aaa-aggTrades-2025-02-0{k + 1}.zip", k, base64.b64encode(x).decode()) for k, x in enumerate(files)],
                                  "file_id long, name string, landed_ms long, content string")
    work = new_work_dir(spark, "t")
    base = spark.createDataFrame([("AAA", 1, 9.0, 9.0, 60000, False), ("AAA", 7, 9.0, 9.0, 60000, False)], TRADES)
    bars = S.BarTable(S.TradeStore(base, f"{work}/trades"), f"{work}/bars").create()
    J.load_files(bars, files, 1, f"{work}/report")
    assert _rows(bars.store.read(), TRADE_COLUMNS) == [
        ("AAA", 1, 10.0, 1.0, 60000, True), ("AAA", 2, 12.0, 3.0, DAY, True), ("AAA", 7, 9.0, 9.0, 60000, False)]
    _check_bars(bars)
    report = _rows(spark.read.parquet(f"{work}/report"), ["file_id", "status", "n_trades", "n_skipped"])
    assert report == [(0, "ok", 2, 1), (1, "ok", 1, 0), (2, "unreadable", 0, 0), (3, "unreadable", 0, 0),
                      (4, "unreadable", 0, 0), (5, "missing_column", 0, 0)]


def _files(spark, files):
    rows = [(k, name, k, content if isinstance(content, str) else base64.b64encode(content).decode()) for k, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, name string, landed_ms long, content string")


def test_damage_of_every_kind_gives_no_line(spark):
    # made-up damage for the test: flags and methods set by hand in a good file, and texts that are no ZIP
    good = _zip(b"a,b\n1,2\n" * 50)
    entry = good.index(b"PK\x01\x02")

    def changed(at, value):
        out = bytearray(good)
        for start in (6 + at, entry + 8 + at):  # the local header and the directory hold the same fields
            out[start:start + 2] = value
        return bytes(out)

    broken = bytearray(good)
    broken[40] ^= 255
    bad = [changed(0, b"\x01\x00"), changed(2, b"\x63\x00"), bytes(broken), good[:60], b"", "<html>é</html>", "=", "\u20ac"]
    files = _files(spark, [("x.zip", content) for content in [*bad, good]])
    assert {r.archive for r in L.zipped_lines(files).collect()} == {str(len(bad))}


def _named_zip(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_kline_files_replace_history_and_are_reported(spark):
    # made-up klines for the test
    line = "{},1,2,0.5,1.5,{},59999,x,7,3,4,0\n".format
    name = "aaa-1m-2025-02.zip"
    files = [(name, _named_zip(**{"note.txt": line(0, 99), "aaa-1m-2025-02.csv": "open_time,open\n" + line(60000, 5) + line(60000, 6) + "120000,1,2"})),
             (name, _named_zip(**{"aaa-1m-2025-02.csv": line(0, 8)})), ("bbb-1m-2025-02.zip", _named_zip(**{"note.txt": line(0, 1)})),
             ("bbb-1m-2025-03.zip", "no file")]
    history = spark.createDataFrame([("AAA", t, *[9.0] * 5, 1, 9.0, 1, 9.0, 9.0, "h") for t in (0, 60000, 180000)], KLINE_SCHEMA)
    folder = new_work_dir(spark, "t")
    merged = J.merge_kline_files(history, _files(spark, files), folder)
    assert _rows(merged, ["symbol", "open_time", "volume", "quote_asset_volume", "ignore"]) == [
        ("AAA", 0, 8.0, None, "0"), ("AAA", 60000, 6.0, None, "0"), ("AAA", 180000, 9.0, 9.0, "h")]
    assert _rows(J.merge_kline_files(merged, _files(spark, files), f"{folder}/again"), KLINE_COLUMNS[:6]) == _rows(merged, KLINE_COLUMNS[:6])
    assert _rows(spark.read.parquet(f"{folder}/report"), ["file_id", "status", "n_rows"]) == [
        (0, "ok", 2), (1, "ok", 1), (2, "unusable", 0), (3, "unusable", 0)]


def test_stored_kline_files_brute_force(spark, sf0001):
    want = {(r.symbol, r.open_time): r.close for r in read_klines(spark, sf0001).collect()}
    for r in read_table(spark, sf0001, "kline_files").orderBy("file_id").collect():
        try:
            text = zipfile.ZipFile(io.BytesIO(base64.b64decode(r.content))).read(r.name.replace(".zip", ".csv")).decode()
        except Exception:
            continue
        for fields in (x.split(",") for x in text.splitlines()):
            if len(fields) >= 12 and fields[0].strip().isdigit():
                want[r.name.split("-1m-")[0].upper(), int(fields[0])] = float(fields[4])
    got = {(r.symbol, r.open_time): r.close for r in J.load_kline_files(spark, sf0001).collect()}
    assert got == want and len(want) > read_klines(spark, sf0001).count()


def test_unusable_archives_are_set_aside(spark, sf0001):
    lines, path = read_table(spark, sf0001, "trade_archive"), os.path.join(new_work_dir(spark, "t"), "quarantine")
    J.quarantine_archives(lines, path)
    bad = {r.archive for r in J.normalize_trades(spark, sf0001).collect() if r.status != "ok"}
    assert bad and {r.archive for r in spark.read.parquet(path).collect()} == bad


def test_missing_days_brute_force(spark, sf0001):
    held, landed = {}, {}
    for r in read_trades(spark, sf0001).collect():
        held.setdefault(r.symbol, set()).add(r.ts_ms // DAY)
    files = read_table(spark, sf0001, "trade_files")
    for trades in (L.archive_trades(read_table(spark, sf0001, "trade_archive")), L.page_trades(read_table(spark, sf0001, "trade_pages")),
                   L.file_trades(files, L.zipped_lines(files)).where("whole")):
        for r in trades.collect():
            landed.setdefault((r.symbol, r.ts_ms // DAY), set()).add(r.trade_id)
    want = sorted((s, date(1970, 1, 1) + timedelta(d), len(landed.get((s, d), ())))
                  for s, days in held.items() for d in range(min(days), max(days)) if d not in days)
    assert want and _rows(J.missing_days(spark, sf0001), ["symbol", "day", "n_landed"]) == want


def test_backfill_loads_requested_ranges_only(spark, sf0001):
    asked = [r for r in J.backfill_requests(read_table(spark, sf0001, "range_requests")).collect()]
    want = {(r.symbol, r.trade_id): tuple(r) for r in read_trades(spark, sf0001).collect()}
    for landed, order in ((L.archive_trades(read_table(spark, sf0001, "trade_archive")), ("archive", "line_no")),
                          (L.page_trades(read_table(spark, sf0001, "trade_pages")), ("page_no", "page_id"))):
        for r in landed.orderBy(*order).collect():
            if any(q.symbol == r.symbol and q.start_ms <= r.ts_ms <= (q.end_ms or r.ts_ms) for q in asked):
                want[r.symbol, r.trade_id] = tuple(r[c] for c in TRADE_COLUMNS)
    assert _rows(J.backfill_trades(spark, sf0001), TRADE_COLUMNS) == sorted(want.values())


def test_newer_bars_replace_stored_ones_whole(spark, sf0001):
    copies = {}
    for r in L.archive_trades(read_table(spark, sf0001, "trade_archive")).orderBy("archive", "line_no").collect():
        copies[r.symbol, r.trade_id] = r
    want = {}
    for trades in (read_trades(spark, sf0001).collect(), copies.values()):
        minutes = {}
        for r in sorted(trades, key=lambda r: (r.ts_ms, r.trade_id)):
            minutes.setdefault((r.symbol, r.ts_ms - r.ts_ms % 60_000), []).append(r)
        want |= {k: (x[0].price, max(r.price for r in x), min(r.price for r in x), x[-1].price, round(sum(r.qty for r in x), 6))
                 for k, x in minutes.items()}
    got = {(r.symbol, r.minute_ts): (r.open, r.high, r.low, r.close, round(r.volume, 6)) for r in J.upsert_bars(spark, sf0001).collect()}
    assert got == want


def test_kline_csv_round_trip(spark, data_root):
    d = os.path.join(data_root, "odd")
    back = J.kline_csv_export(spark, d)
    assert _rows(back, KLINE_COLUMNS) == _rows(read_klines(spark, d), KLINE_COLUMNS)


def test_archive_parser_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "trade_archive").toPandas()
    alias = {"aggTradeId": "agg_trade_id", "qty": "quantity", "timestamp": "transact_time",
             "isBuyerMaker": "is_buyer_maker"}
    want = []
    for name, g in lines.groupby("archive"):
        head = g[g.line_no == 0].line.iloc[0]
        cols = [alias.get(c.strip(), c.strip()) for c in head.split(",")]
        need = ["agg_trade_id", "price", "quantity", "transact_time", "is_buyer_maker"]
        if not head.strip() or any(c not in cols for c in need):
            continue
        for line in g[g.line_no > 0].line:
            f = line.split(",")
            flag = f[cols.index("is_buyer_maker")].strip().lower() in ("true", "1")
            want.append((name, int(f[cols.index("agg_trade_id")]), float(f[cols.index("price")]),
                         float(f[cols.index("quantity")]), int(f[cols.index("transact_time")]), flag))
    got = J.read_trade_archives(spark, sf001)
    assert _rows(got, ["archive", "trade_id", "price", "qty", "ts_ms", "is_buyer_maker"]) == sorted(want)


def test_page_parser_accepts_both_spellings(spark):
    # made-up pages for the test, one per spelling, plus an empty page
    pages = spark.createDataFrame([
        (1, " aaa ", 0, 0, '[{"a":0,"p":"100.0","q":"2.0","T":1704067200000,"m":false}]'),
        (2, "AAA", 1, 0, '[{"aggTradeId":2,"price":"101.0","qty":"1.0","timestamp":1704067200000,'
                         '"isBuyerMaker":true}]'),
        (3, "AAA", 2, 0, "[]"),
    ], "page_id long, symbol string, page_no int, fetched_ms long, body string")
    got = sorted(tuple(r) for r in L.page_trades(pages).select(
        "page_id", "symbol", "trade_id", "price", "qty", "ts_ms", "is_buyer_maker").collect())
    assert got == [(1, "AAA", 0, 100.0, 2.0, 1704067200000, False),
                   (2, "AAA", 2, 101.0, 1.0, 1704067200000, True)]


def test_message_parser(spark):
    import datetime
    ts = datetime.datetime(2024, 1, 1)
    # made-up stream messages for the test: bare, wrapped without s, a reply and an error text
    msgs = spark.createDataFrame([
        (1, "aaa@aggTrade", ts, '{"e":"aggTrade","E":1,"s":"AAA","a":3,"p":"99.5","q":"4.0","T":1704067230000,"m":true}'),
        (2, "bbb@aggTrade", ts, '{"stream":"bbb@aggTrade","data":{"e":"aggTrade","a":0,"p":"1","q":"2","T":5,"m":false}}'),
        (3, "aaa@aggTrade", ts, '{"result":null,"id":1}'),
        (4, "aaa@aggTrade", ts, "connection reset " * 50),
    ], "msg_id long, feed string, received_at timestamp, body string")
    got = sorted(tuple(r) for r in L.message_trades(msgs).select(
        "msg_id", "symbol", "trade_id", "price", "qty", "ts_ms", "is_buyer_maker").collect())
    assert got == [(1, "AAA", 3, 99.5, 4.0, 1704067230000, True), (2, "BBB", 0, 1.0, 2.0, 5, False)]


def test_flag_coercion(spark):
    from tickloom.functions.exprs import flag_true
    df = spark.createDataFrame([("true",), ("TRUE",), ("True",), ("1",), ("0",), ("yes",), ("no",), ("false",)],
                               "f string")
    assert [r[0] for r in df.select(flag_true("f")).collect()] == [True, True, True, True, False, False,
                                                                   False, False]


def test_kline_merge_newest_wins(spark, sf001):
    merged = J.merge_keep_last(spark, sf001)
    keys = [(r.symbol, r.open_time) for r in merged.collect()]
    assert len(keys) == len(set(keys))
    parsed = L.kline_rows(read_table(spark, sf001, "kline_archive"))
    last = S.keep_last(parsed, ["symbol", "open_time"], F.struct("archive", "line_no"))
    m = {(r.symbol, r.open_time): r for r in merged.collect()}
    for r in last.collect():
        assert m[(r.symbol, r.open_time)].close == r.close


def test_statistics_of_loads_count_every_row(spark, sf0001):
    loads = {}
    for r in J.read_trade_archives(spark, sf0001).collect():
        loads.setdefault((r.archive, r.symbol), []).append(r.ts_ms)
    for r in J.read_trade_pages(spark, sf0001).collect():
        loads.setdefault((str(r.page_id), r.symbol), []).append(r.ts_ms)
    want = sorted((*key, len(times), min(times), max(times)) for key, times in loads.items())
    assert _rows(J.ingest_stats(spark, sf0001), ["load", "symbol", "n_trades", "min_ts_ms", "max_ts_ms"]) == want != []


def test_missing_ranges_end_before_the_first_live_trade(spark, sf0001):
    live, stored = {}, {}
    for r in J.read_trade_stream(spark, sf0001).collect():
        live[r.symbol] = min(r.ts_ms, live.get(r.symbol, r.ts_ms))
    for r in read_trades(spark, sf0001).collect():
        stored[r.symbol] = max(r.ts_ms, stored.get(r.symbol, r.ts_ms))
    for start in (0, max(live.values()) - 1, max(live.values())):
        spans = ((symbol, max(start, stored.get(symbol, -1) + 1), first - 1) for symbol, first in live.items())
        want = sorted(span for span in spans if span[1] <= span[2])
        assert _rows(J.missing_ranges(spark, sf0001, start), ["symbol", "from_ms", "to_ms"]) == want
        assert bool(want) == (start < max(live.values()))


def test_loads_are_compared_with_trades_in_their_blocks_of_ids_only(spark):
    block = 1 << S.BLOCK_BITS
    row = "'A' symbol", "id trade_id", "1D price", "1D qty", "id ts_ms", "true is_buyer_maker"
    store = S.TradeStore(spark.range(3 * block).selectExpr(*row), os.path.join(new_work_dir(spark, "t"), "trades"))
    late = spark.range(block - 1, block).union(spark.range(7 * block, 7 * block + 1)).selectExpr(*row).withColumn("price", F.lit(2.0))
    assert store.upsert(late.select("*", *S.precedence(1)), 1) == 2
    assert _rows(store.blocks.read(1), ["symbol", "id_block"]) == [("A", 0), ("A", 7)]
    assert store._held(2, near_load=1).count() == block + 1
    want = [(k, 2.0 if k == block - 1 else 1.0) for k in range(3 * block)] + [(7 * block, 2.0)]
    assert _rows(store.read(), ["trade_id", "price"]) == want
    assert _rows(store.changed(1).where("before is not null"), ["trade_id"]) == [(block - 1,)]


def test_sets_of_numbers_hold_just_what_was_put_in(spark):
    numbers = spark.createDataFrame([("A", n) for n in (-4097, -1, 0, 63, 64, 4095, 4096, 1 << 40)] + [("B", 5)], "symbol string, n long")
    held = S.number_set(numbers, "n", F.col("n") != 64)
    asked = spark.range(-9000, 9000).selectExpr("'A' symbol", "id n").union(numbers)
    want = {("A", n) for n in (-4097, -1, 0, 63, 4095, 4096, 1 << 40)} | {("B", 5)}
    assert set(_rows(S.in_set(asked, held, "n"), ["symbol", "n"])) == want
    assert set(_rows(S.in_set(asked, held, "n", "left_anti"), ["symbol", "n"])) == {("A", n) for n in range(-9000, 9000)} - want


def test_stored_trades_stay_where_they_are_when_a_large_load_is_read(spark):
    row = "'A' symbol", "id trade_id", "1D price", "1D qty", "id ts_ms", "true is_buyer_maker"
    store = S.TradeStore(spark.range(40_000).selectExpr(*row), os.path.join(new_work_dir(spark, "t"), "trades"))
    store.upsert(spark.range(10_000, 30_000).selectExpr(*row).withColumn("price", F.rand(1)).select("*", *S.precedence(1)), 1)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")  # less than the load, as if both were larger
    try:
        trades = store.read()
        assert "SortMergeJoin" not in trades._jdf.queryExecution().sparkPlan().toString()
        assert trades.count() == 40_000 and trades.where("price < 1").count() == 20_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_reads_between_times_follow_trades_that_moved(spark):
    row = "symbol string, trade_id long, price double, qty double, ts_ms long, is_buyer_maker boolean"
    store = S.TradeStore(spark.createDataFrame([("A", n, 1.0, 1.0, 100 * n, True) for n in range(5)], row), os.path.join(new_work_dir(spark, "t"), "trades"))
    for load, moved in enumerate([[(1, 900), (3, 120)], [(1, 950), (3, 910)], [(1, 130)]], 1):
        store.upsert(spark.createDataFrame([("A", n, 2.0, 1.0, ts, True) for n, ts in moved], row).select("*", *S.precedence(load)), load)
    for start, end in ((100, 199), (200, 399), (900, 999), (None, 150)):
        want = [r for r in _rows(store.read(), ["trade_id", "ts_ms"]) if (start or 0) <= r[1] <= end]
        assert _rows(store.read(start, end), ["trade_id", "ts_ms"]) == want
    assert _rows(store.read(), ["trade_id", "ts_ms"]) == [(0, 0), (1, 130), (2, 200), (3, 910), (4, 400)]


def test_lines_of_archives_stay_where_they_are(spark, sf001):
    incoming = J.archive_incoming(read_table(spark, sf001, "trade_archive"))
    assert "SortMergeJoin" not in incoming._jdf.queryExecution().sparkPlan().toString()


def test_overlapping_ranges_become_one(spark):
    ranges = [("A", 5, 9), ("A", 1, 3), ("A", 8, 20), ("A", 5, 6), ("A", 5, 9), ("A", 21, 22), ("A", 40, 30), ("B", 2, 2), ("A", 60, 60), ("A", 60, 70)]
    got = merged_ranges(spark.createDataFrame(ranges, "symbol string, lo long, hi long"), ["symbol"], "lo", "hi")
    assert _rows(got, ["symbol", "lo", "hi"]) == [("A", 1, 3), ("A", 5, 20), ("A", 21, 22), ("A", 60, 70), ("B", 2, 2)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trades_are_sorted_once_and_after_the_shuffle(spark, sf0001):
    trades = read_trades(spark, sf0001)
    plan = _plan(B.minute_locals(trades))
    assert "SortAggregate" not in plan and plan.count("Sort [") == plan.count("Exchange") == 1
    store = S.TradeStore(trades, os.path.join(new_work_dir(spark, "t"), "trades"))
    bars = S.BarTable(store, os.path.join(new_work_dir(spark, "t"), "bars")).create()
    assert _plan(bars.read()).count("Exchange") == 1


def test_minutes_open_and_close_with_their_first_and_last_trade(spark):
    row = "symbol string, trade_id long, price double, qty double, ts_ms long, is_buyer_maker boolean"
    trades = [("A", 3, 5.0, 4.0, 10, False), ("A", 1, 7.0, 1.0, 10, True), ("A", 2, 9.0, 2.0, 59_999, True), ("A", 4, 6.0, 3.0, 60_000, False)]
    cols = ["minute_ts", "open", "high", "low", "close", "volume", "l_open", "l_high", "l_low", "l_close", "last_ts_ms"]
    assert _rows(B.minute_locals(spark.createDataFrame(trades, row)), cols) == [
        (0, 7.0, 9.0, 5.0, 9.0, 7.0, -1.0, 3.0, -1.0, 1.0, 59_999), (60_000, 6.0, 6.0, 6.0, 6.0, 3.0, 3.0, 3.0, 3.0, 3.0, 60_000)]


def test_live_messages_are_parsed_once_for_missing_ranges(spark, sf0001):
    live = L.message_trades(read_table(spark, sf0001, "market_messages"))
    plan = _plan(J.gap_ranges(read_trades(spark, sf0001), live, 0))
    assert plan.count("from_json(") == 2  # the message, and the data wrapped in it
