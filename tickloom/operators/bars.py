"""Trades to bars: price candles, cumulative volume delta, resampling and profiles.

Price candles aggregate partially before the shuffle (map-side combine), so only
one row per symbol, bucket and input partition crosses the network.

Cumulative volume delta (CVD) is computed in two levels so that no task ever has
to sort a symbol's whole trade history:

1. inside each (symbol, minute) the running sum of delta gives a local OHLC,
   whose close is the minute's net delta;
2. an exclusive running sum of those closes per symbol (bar level, one row per
   minute) gives each minute's offset, which is added to the local values.

Bar-level windows are bounded by the number of minutes in a symbol's history,
not by its trade count, so a symbol holding a third of all trades costs the
same there as any other symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.exprs import (
    MINUTE_MS,
    bucket_start,
    price_bucket_index,
    signed_delta,
    trade_order,
)

PRICE_AGGS = ("open", "high", "low", "close", "volume")
CVD_AGGS = ("open", "high", "low", "close")


def with_delta(trades: DataFrame) -> DataFrame:
    """Trades with ``delta``: -qty when the buyer was the maker, else +qty."""
    return trades.withColumn("delta", signed_delta())


def signed_deltas(trades: DataFrame) -> DataFrame:
    return trades.select("symbol", "trade_id", signed_delta().alias("delta"))


def candles(trades: DataFrame, interval: int = MINUTE_MS) -> DataFrame:
    """OHLCV per symbol and epoch-aligned bucket, open/close by trade order."""
    order = trade_order()
    return (
        trades.groupBy("symbol", bucket_start("ts_ms", interval).alias("minute_ts"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("qty").alias("volume"),
        )
    )


def _minute_running_delta(trades: DataFrame) -> DataFrame:
    """Trades with ``minute_ts``, ``delta`` and ``run``: the running delta inside the minute.

    Trades are shuffled as they are stored; what follows from their columns is added afterwards."""
    w = (Window.partitionBy("symbol", "minute_ts").orderBy("ts_ms", "trade_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    minute = bucket_start("ts_ms", MINUTE_MS)
    return (
        trades.repartition("symbol", minute).select(
            "symbol", "trade_id", "ts_ms", "price", "qty",
            minute.alias("minute_ts"),
            signed_delta().alias("delta"),
        )
        .withColumn("run", F.sum("delta").over(w))
    )


def _minute_offsets(local: DataFrame) -> DataFrame:
    """Add ``offset``: the symbol's CVD before the minute (exclusive running sum of closes)."""
    w = (Window.partitionBy("symbol").orderBy("minute_ts")
         .rowsBetween(Window.unboundedPreceding, -1))
    return local.withColumn("offset", F.coalesce(F.sum("l_close").over(w), F.lit(0.0)))


def minute_bars(trades: DataFrame) -> DataFrame:
    """One row per symbol and minute with price OHLCV, the local CVD OHLC of the
    minute (``l_*``) and the absolute CVD OHLC (``cvd_*``).

    The local values are what a later repair needs: a late trade only rescans
    its own minute, and the absolute values follow from the prefix sum over bars.
    """
    return with_absolute_cvd(minute_locals(trades))


def with_absolute_cvd(local: DataFrame) -> DataFrame:
    """Adds the absolute CVD (``cvd_*``) to bars that count it from the start of their minute."""
    return absolute_cvd(_minute_offsets(local))


def minute_locals(trades: DataFrame) -> DataFrame:
    """Price OHLCV, local CVD OHLC (``l_*``) and last trade time per symbol and minute.

    The window that orders a minute's trades also marks the first and the last one, so that plain
    numbers are left to aggregate, which needs no sort. Of equal first trades the last one counts.
    """
    w = Window.partitionBy("symbol", "minute_ts").orderBy("ts_ms", "trade_id")
    marked = (_minute_running_delta(trades).withColumn("place", F.rank().over(w))
              .withColumn("next", F.lead(trade_order()).over(w)))
    first = (F.col("place") == 1) & ~F.col("next").eqNullSafe(trade_order())
    last = F.col("next").isNull()
    return (
        marked.groupBy("symbol", "minute_ts")
        .agg(
            F.max(F.when(first, F.col("price"))).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(F.when(last, F.col("price"))).alias("close"),
            F.sum("qty").alias("volume"),
            F.max(F.when(first, F.col("run"))).alias("l_open"),
            F.max("run").alias("l_high"),
            F.min("run").alias("l_low"),
            F.max(F.when(last, F.col("run"))).alias("l_close"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )


def absolute_cvd(with_offset: DataFrame) -> DataFrame:
    """Turn local CVD values plus ``offset`` into absolute ``cvd_*`` columns."""
    return with_offset.select(
        "*",
        *[(F.col("offset") + F.col(f"l_{k}")).alias(f"cvd_{k}") for k in CVD_AGGS],
    )


def cvd_local_minutes(trades: DataFrame) -> DataFrame:
    """Local CVD OHLC per symbol and minute (relative to the minute's start)."""
    order = trade_order()
    return (
        _minute_running_delta(trades)
        .groupBy("symbol", "minute_ts")
        .agg(
            F.min_by("run", order).alias("l_open"),
            F.max("run").alias("l_high"),
            F.min("run").alias("l_low"),
            F.max_by("run", order).alias("l_close"),
        )
    )


def cvd_candles(trades: DataFrame) -> DataFrame:
    """One-minute CVD bars, absolute over each symbol's whole history from 0.

    The open is the CVD after the minute's first trade, not the previous close.
    """
    bars = absolute_cvd(_minute_offsets(cvd_local_minutes(trades)))
    return bars.select("symbol", "minute_ts",
                       *[F.col(f"cvd_{k}").alias(k) for k in CVD_AGGS])


def running_cvd(trades: DataFrame) -> DataFrame:
    """Every trade with its delta and the symbol's CVD after it, in trade order.

    The per-trade side stays partitioned by (symbol, minute) from the in-minute
    window, so joining the bar-level offsets back only shuffles the bars.
    """
    per_trade = _minute_running_delta(trades)
    order = trade_order()
    offsets = _minute_offsets(
        per_trade.groupBy("symbol", "minute_ts").agg(F.max_by("run", order).alias("l_close"))
    ).select("symbol", "minute_ts", "offset")
    return (
        per_trade.join(offsets, ["symbol", "minute_ts"])
        .select("symbol", "trade_id", "ts_ms", "delta",
                (F.col("offset") + F.col("run")).alias("cvd"))
    )


def resample_price(bars_1m: DataFrame, interval: int, keys=("symbol",)) -> DataFrame:
    """Coarser price bars from one-minute bars: first open, largest high, smallest
    low, last close, summed volume. One minute is returned unchanged."""
    if int(interval) == MINUTE_MS:
        return bars_1m.select(*keys, "minute_ts", *PRICE_AGGS)
    return (
        bars_1m.groupBy(*keys, bucket_start("minute_ts", interval).alias("minute_ts"))
        .agg(
            F.min_by("open", "minute_ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "minute_ts").alias("close"),
            F.sum("volume").alias("volume"),
        )
    )


def resample_cvd_bars(cvd_1m: DataFrame, interval: int, keys=("symbol",)) -> DataFrame:
    """Coarser CVD bars from absolute one-minute CVD bars (values are not rebased)."""
    if int(interval) == MINUTE_MS:
        return cvd_1m.select(*keys, "minute_ts", *CVD_AGGS)
    return (
        cvd_1m.groupBy(*keys, bucket_start("minute_ts", interval).alias("minute_ts"))
        .agg(
            F.min_by("open", "minute_ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "minute_ts").alias("close"),
        )
    )


def resample_by_column(bars_1m: DataFrame, interval_col: str, keys: list[str],
                       with_volume: bool = True) -> DataFrame:
    """Resample one-minute bars where each row carries its own interval column."""
    aggs = [
        F.min_by("open", "minute_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "minute_ts").alias("close"),
    ]
    if with_volume:
        aggs.append(F.sum("volume").alias("volume"))
    return bars_1m.groupBy(
        *keys, bucket_start("minute_ts", F.col(interval_col)).alias("minute_ts")
    ).agg(*aggs)


def volume_profile(trades: DataFrame, bucket_size: float = 0.01, keys=("symbol",)) -> DataFrame:
    """Summed quantity per price bucket ``floor(price / size) * size``."""
    if not bucket_size or bucket_size <= 0:
        raise ValueError("bucket_size must be positive")
    size = float(bucket_size)
    return (
        trades.groupBy(*keys, price_bucket_index("price", size).alias("bucket"))
        .agg(F.sum("qty").alias("volume"))
        .select(*keys, (F.col("bucket").cast("double") * F.lit(size)).alias("price"), "volume")
    )


def coverage(trades: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Earliest and latest trade time per symbol; listed symbols without trades get nulls."""
    spans = trades.groupBy("symbol").agg(
        F.min("ts_ms").alias("min_ts_ms"), F.max("ts_ms").alias("max_ts_ms"))
    if symbols is None:
        return spans
    wanted = sorted({s.strip().upper() for s in symbols})
    spark = trades.sparkSession
    asked = spark.createDataFrame([(s,) for s in wanted], "symbol string")
    return asked.join(spans, "symbol", "left")


def cvd_state(trades: DataFrame) -> DataFrame:
    """Per-symbol CVD carry: total delta and last trade time."""
    return trades.groupBy("symbol").agg(
        F.sum(signed_delta()).alias("last_cvd"), F.max("ts_ms").alias("last_ts_ms"))


def align_price_cvd(price: DataFrame, cvd: DataFrame) -> DataFrame:
    """Price and CVD bars side by side; a missing side is null."""
    c = cvd.select("symbol", "minute_ts", *[F.col(k).alias(f"cvd_{k}") for k in CVD_AGGS])
    return price.join(c, ["symbol", "minute_ts"], "full_outer")


def chart_bars(bars: DataFrame) -> DataFrame:
    """Chart shape: epoch seconds, OHLC, volume defaulting to 0, and an up flag."""
    return bars.select(
        "symbol",
        F.floor(F.col("minute_ts") / 1000).cast("bigint").alias("time"),
        "open", "high", "low", "close",
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        (F.col("close") >= F.col("open")).alias("up"),
    )


def between_inclusive(c: Column, start_ms, end_ms) -> Column:
    """Inclusive range test where either bound may be None."""
    cond = F.lit(True)
    if start_ms is not None:
        cond = cond & (c >= F.lit(int(start_ms)))
    if end_ms is not None:
        cond = cond & (c <= F.lit(int(end_ms)))
    return cond
