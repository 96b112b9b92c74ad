"""Stored tables: names, schemas and a pruned Parquet reader."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRADE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
])
TRADE_COLUMNS = [f.name for f in TRADE_SCHEMA.fields]

# The twelve positional kline columns of the exchange's kline files, in file order.
KLINE_FIELDS = [
    "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_asset_volume", "number_of_trades", "taker_buy_base", "taker_buy_quote", "ignore",
]
KLINE_LONGS = {"open_time", "close_time", "number_of_trades"}
KLINE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(name, T.LongType() if name in KLINE_LONGS
                     else T.StringType() if name == "ignore" else T.DoubleType())
       for name in KLINE_FIELDS]
)
KLINE_COLUMNS = [f.name for f in KLINE_SCHEMA.fields]

BAR_COLUMNS = ["symbol", "minute_ts", "open", "high", "low", "close", "volume"]
CVD_COLUMNS = ["symbol", "minute_ts", "open", "high", "low", "close"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agg_trades").select(*TRADE_COLUMNS)


def read_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "klines").select(*KLINE_COLUMNS)
