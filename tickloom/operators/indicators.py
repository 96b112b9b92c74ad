"""Bar indicators per series: EMA, crossover level, rolling z-score, returns,
drawdown and forward extremes.

Windows count rows, not time, and never cross series; every window is
partitioned by the series key (symbol, or run id for backtests). Bar series are
bounded by the minutes they span, so a per-series partition stays small even
for a symbol holding a large share of all trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.scan import ema_step, ordered_scan

FAST_SPAN = 25
SLOW_SPAN = 100
Z_WINDOW = 500
HORIZON = 20
THRESHOLD = 0.002


def kline_bars(klines: DataFrame) -> DataFrame:
    """Bars for indicators: klines with null open or close dropped."""
    return klines.where(F.col("open").isNotNull() & F.col("close").isNotNull())


def _w(key: str, order: str = "open_time") -> Window:
    return Window.partitionBy(key).orderBy(order)


def ema_pair(bars: DataFrame, key: str = "symbol", fast=FAST_SPAN, slow=SLOW_SPAN,
             order: str = "open_time") -> DataFrame:
    """Add ``ema_fast`` and ``ema_slow`` of close; spans may be numbers or columns.

    ``alpha = 2 / (span + 1)``, the first bar's average is its close, then
    ``e = e + alpha * (x - e)`` in order.
    """
    def alpha(span) -> Column:
        s = span if isinstance(span, Column) else F.lit(float(span))
        return F.lit(2.0) / (s.cast("double") + F.lit(1.0))

    prepared = bars.withColumn("_a_fast", alpha(fast)).withColumn("_a_slow", alpha(slow))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in prepared.schema.fields)
    schema += ", ema_fast double, ema_slow double"
    out = ordered_scan(prepared, key, [order], schema,
                       ema_step("close", ["_a_fast", "_a_slow"], ["ema_fast", "ema_slow"], key))
    return out.drop("_a_fast", "_a_slow")


def crossover_signal(with_ema: DataFrame) -> DataFrame:
    """+1 when the fast average is above the slow one, -1 below, 0 when equal."""
    sig = (F.when(F.col("ema_fast") > F.col("ema_slow"), 1)
           .when(F.col("ema_fast") < F.col("ema_slow"), -1).otherwise(0))
    return with_ema.withColumn("signal", sig.cast("int"))


def _moments(frame: Window) -> Column:
    """Count, mean, sum of squared distances from it, and extremes of close over a frame. The mean
    is counted from the block's first close, which keeps small moves of large prices exact."""
    n, moved = F.count("close").over(frame), F.col("close") - F.col("_from")
    return F.struct(n.alias("n"), F.col("_from").alias("from"), F.avg(moved).over(frame).alias("moved"),
                    (F.var_pop(moved).over(frame) * n).alias("squares"),
                    F.min("close").over(frame).alias("low"), F.max("close").over(frame).alias("high"))


def with_zscore(bars: DataFrame, key: str, window: int | Column, order: str = "open_time") -> DataFrame:
    """Adds mean, sample standard deviation and z of close over the last ``window`` rows, which
    may differ between series.

    Rows are cut into blocks as long as the window, so a window is the end of one block and the
    start of the next. Moments from each row to both ends of its block are running values, and
    two of them joined give any window: a row costs the same whatever the window's length.
    """
    size = F.lit(window) if isinstance(window, int) else F.when(window > 0, window)
    rows = (bars.withColumn("_n", F.row_number().over(_w(key, order))).withColumn("_size", size)
            .withColumn("_block", F.floor((F.col("_n") - 1) / F.col("_size"))))
    block = Window.partitionBy(key, "_block")
    rows = (rows.withColumn("_from", F.first("close").over(block.orderBy(order)))
            .withColumn("_new", _moments(block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_old", _moments(block.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0))))
    if isinstance(window, int):
        rows = rows.withColumn("_old", F.lag("_old", window - 1).over(_w(key, order)))
    else:
        ends = rows.where("_size is not null").select(key, (F.col("_n") + F.col("_size") - 1).alias("_n"), "_old")
        rows = rows.drop("_old").join(ends, [key, "_n"], "left")
    whole = F.col("_n") % F.col("_size") == 0  # the window is a block
    new, old = F.col("_new"), F.col("_old")
    apart = (new["from"] - old["from"]) + (new["moved"] - old["moved"])
    mean = F.when(whole, new["from"] + new["moved"]).otherwise(old["from"] + (old["moved"] + apart * new["n"] / F.col("_size")))
    squares = F.when(whole, new["squares"]).otherwise(new["squares"] + old["squares"] + apart * apart * new["n"] * old["n"] / F.col("_size"))
    flat = F.least(new["low"], old["low"]) == F.greatest(new["high"], old["high"])
    full = F.col("_n") >= F.col("_size")
    out = (rows.withColumn("mean", F.when(full, F.when(flat, new["low"]).otherwise(mean)))
           .withColumn("sd", F.when(full & (F.col("_size") > 1), F.when(flat, 0.0).otherwise(F.sqrt(squares / (F.col("_size") - 1)))))
           .drop("_n", "_size", "_block", "_from", "_new", "_old"))
    return out.withColumn("z", F.when(F.col("sd") != 0, (F.col("close") - F.col("mean")) / F.col("sd")))


def rolling_zscore(bars: DataFrame, key: str = "symbol", window: int = Z_WINDOW,
                   order: str = "open_time") -> DataFrame:
    """Mean, sample standard deviation and z of close over the last ``window`` rows.

    Null until ``window`` rows exist; z is null when the deviation is 0.
    """
    if window < 1:
        raise ValueError("window must be positive")
    return with_zscore(bars, key, window, order)


def returns(bars: DataFrame, key: str = "symbol", order: str = "open_time") -> DataFrame:
    """Simple return from the previous row; null on the first row or a zero previous close."""
    prev = F.lag("close").over(_w(key, order))
    return bars.withColumn("ret", F.try_divide(F.col("close"), prev) - F.lit(1.0))


def drawdown(bars: DataFrame, key: str = "symbol", order: str = "open_time") -> DataFrame:
    """Running peak of close and ``(peak - close) / peak`` (null when the peak is 0)."""
    peak = F.max("close").over(_w(key, order).rowsBetween(Window.unboundedPreceding, 0))
    out = bars.withColumn("peak", peak)
    return out.withColumn("drawdown", F.try_divide(F.col("peak") - F.col("close"), F.col("peak")))


def forward_extremes(bars: DataFrame, key: str = "symbol", horizon: int = HORIZON,
                     threshold: float = THRESHOLD, order: str = "open_time") -> DataFrame:
    """Highest and lowest close of the next ``horizon`` rows and the strict threshold tests."""
    w = _w(key, order).rowsBetween(1, horizon)
    out = (bars.withColumn("fwd_max", F.max("close").over(w))
           .withColumn("fwd_min", F.min("close").over(w)))
    up = F.coalesce(F.col("fwd_max") > F.col("close") * F.lit(1.0 + threshold), F.lit(False))
    down = F.coalesce(F.col("fwd_min") < F.col("close") * F.lit(1.0 - threshold), F.lit(False))
    return out.withColumn("up", up).withColumn("down", down)
