import os

from pyspark.sql import functions as F
from tickloom.operators import store as S
from tickloom.sources import landed as L
from tickloom.sources.tables import TRADE_COLUMNS, read_table, read_trades


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _batch_final(spark, d):
    stored = read_trades(spark, d).select(*TRADE_COLUMNS, F.lit(-1).cast("long").alias("seq"))
    msgs = L.message_trades(read_table(spark, d, "market_messages")).select(
        *TRADE_COLUMNS, F.col("msg_id").alias("seq"))
    return S.keep_last(stored.unionByName(msgs), ["symbol", "trade_id"], F.col("seq"))


def test_messages_are_parsed_once_whatever_is_asked_of_them(spark, sf0001):
    trades = L.message_trades(read_table(spark, sf0001, "market_messages")).where("trade_id is not null and ts_ms is not null")
    plan = trades._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 2  # the message, and the data wrapped in it
