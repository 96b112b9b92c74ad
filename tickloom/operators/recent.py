"""The days that the newest bars of a request need, found from counts of buckets per day.

Requests for the last n bars reach back as far as n buckets with trades go, which may be an
hour or years. An index with one row per symbol, interval and day tells where each request
begins; only trades from there on are ordered and built into bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.exprs import DAY_MS, MINUTE_MS, bucket_start, signed_delta
from tickloom.operators import bars
from tickloom.operators.ranges import range_semi_join
from tickloom.operators.store import materialize


def needed_ranges(trades: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, symbol, from_ms, until_ms``: times whose trades hold the last ``n`` buckets
    at ``interval_ms`` up to the minute of ``end_ms``. ``from_ms`` begins a day, and buckets that
    start from then on are whole. Requests of symbols without trades are left out."""
    minutes = trades.select("symbol", bucket_start("ts_ms", MINUTE_MS).alias("minute_ts")).distinct()
    pairs = requests.select("symbol", "interval_ms").distinct()
    buckets = minutes.join(pairs, "symbol").select(
        "symbol", "interval_ms", bucket_start("minute_ts", F.col("interval_ms")).alias("start")).distinct()
    counts = buckets.groupBy("symbol", "interval_ms", bucket_start("start", DAY_MS).alias("day")).count()
    so_far = F.sum("count").over(Window.partitionBy("symbol", "interval_ms").orderBy("day"))
    index = (counts.withColumn("through", so_far).groupBy("symbol", "interval_ms")
             .agg(F.collect_list(F.struct("day", "through", (F.col("through") - F.col("count")).alias("before"))).alias("days")))

    last_day = bucket_start(bucket_start("end_ms", F.col("interval_ms")), DAY_MS)
    earlier = requests.join(index, ["symbol", "interval_ms"]).withColumn("earlier", F.filter("days", lambda d: d["day"] < last_day))
    surplus = F.array_max("earlier.through") - F.col("n")  # buckets that may be left out
    start = F.array_max(F.transform(F.filter("earlier", lambda d: d["before"] <= surplus), lambda d: d["day"]))
    return earlier.select("request_id", "symbol", F.coalesce(start, F.array_min("days.day")).alias("from_ms"),
                          (bucket_start("end_ms", MINUTE_MS) + MINUTE_MS - 1).alias("until_ms"))


def trades_within(trades: DataFrame, ranges: DataFrame) -> DataFrame:
    """Trades inside at least one of the ranges; the outermost bounds reach the scan."""
    ranges = materialize(ranges)
    low, high = ranges.agg(F.min("from_ms"), F.max("until_ms")).first()
    return range_semi_join(trades.where(F.col("ts_ms").between(low, high)), ranges, ["symbol"], "ts_ms", "from_ms", "until_ms")


def minute_bars_of_days(trades: DataFrame, chosen: DataFrame) -> DataFrame:
    """One-minute price and CVD bars (``cvd_*``) of the ``chosen`` trades, with CVD counted from the first of all ``trades``.

    ``chosen`` holds days from their beginning. Trades of other days are only added up."""
    day = bucket_start("minute_ts", DAY_MS)
    daily = trades.groupBy("symbol", bucket_start("ts_ms", DAY_MS).alias("day")).agg(F.sum(signed_delta()).alias("net"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    base = daily.select("symbol", "day", F.coalesce(F.sum("net").over(earlier), F.lit(0.0)).alias("base"))
    before = Window.partitionBy("symbol", "day").orderBy("minute_ts").rowsBetween(Window.unboundedPreceding, -1)
    local = bars.minute_locals(chosen).withColumn("day", day).join(base, ["symbol", "day"])
    placed = local.withColumn("offset", F.col("base") + F.coalesce(F.sum("l_close").over(before), F.lit(0.0)))
    return bars.absolute_cvd(placed).select("symbol", "minute_ts", *bars.PRICE_AGGS, *[f"cvd_{k}" for k in bars.CVD_AGGS])
