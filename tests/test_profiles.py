import math
import os

from pyspark.sql import functions as F
from tickloom.operators import store as S
from tickloom.operators.profiles import ProfileTable, chart_starts
from tickloom.session import new_work_dir

TRADES = "symbol string, trade_id long, price double, qty double, ts_ms long, is_buyer_maker boolean"
MINUTE = 60_000


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_corrected_trades_leave_their_old_bucket(spark):
    stored = [("A", k, 10.0 + k % 3, 1.0, k * MINUTE, False) for k in range(9)] + [("A", 50, 77.0, 0.1, 8 * MINUTE, False)]
    trades = spark.createDataFrame(stored, TRADES)
    charts = spark.createDataFrame([(1, "A", MINUTE, 3), (2, "A", 2 * MINUTE, 100), (3, "B", MINUTE, 5)],
                                   "sub_id long, symbol string, interval_ms long, n int")
    starts = chart_starts(trades, charts)
    assert rows(starts.select("sub_id", F.greatest("from_ms", F.lit(-1)))) == [(1, 6 * MINUTE), (2, 0), (3, -1)]
    work = new_work_dir(spark, "t")
    table = ProfileTable(S.TradeStore(trades, f"{work}/trades"), starts, f"{work}/profiles", 0.5).create()
    assert rows(table.read()) == [(1, 10.0, 1.0), (1, 11.0, 1.0), (1, 12.0, 1.0), (1, 77.0, 0.1),
                                  (2, 10.0, 3.0), (2, 11.0, 3.0), (2, 12.0, 3.0), (2, 77.0, 0.1)]

    # the only trade of bucket 77 moves to 78.6, one trade moves out of the first chart's time, and B begins
    changed = [("A", 50, 78.6, 0.3, 8 * MINUTE, False), ("A", 8, 12.0, 1.0, MINUTE, False), ("B", 1, 5.2, 2.0, -7, True)]
    for load in (1, 1, 2):  # repeated loads change nothing
        table.store.upsert(spark.createDataFrame(changed, TRADES).select("*", *S.precedence(3)), load)
        table.update(load)
        assert rows(table.read()) == [(1, 10.0, 1.0), (1, 11.0, 1.0), (1, 78.5, 0.3),
                                      (2, 10.0, 3.0), (2, 11.0, 3.0), (2, 12.0, 3.0), (2, 78.5, 0.3), (3, 5.0, 2.0)]
    told = {(r.sub_id, r.price): r.volume for r in table.updates(1).collect()}
    assert told == {(1, 12.0): None, (1, 77.0): None, (1, 78.5): 0.3, (2, 77.0): None, (2, 78.5): 0.3, (3, 5.0): 2.0}
    assert table.updates(2).isEmpty()


def same(table, want):
    got = {(r.sub_id, r.price): r.volume for r in table.collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - v) < 1e-6 for k, v in want.items())
