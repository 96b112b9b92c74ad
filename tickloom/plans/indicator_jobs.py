"""Indicator, segmentation and study jobs over the merged one-minute kline history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import indicators as I
from tickloom.operators import trends as T
from tickloom.session import apply_job_conf, new_work_dir
from tickloom.sources.tables import read_klines


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return I.kline_bars(read_klines(spark, data_dir)).select("symbol", "open_time", "open", "close")


def ema(spark: SparkSession, data_dir: str, fast_span: int = I.FAST_SPAN,
        slow_span: int = I.SLOW_SPAN) -> DataFrame:
    """Fast and slow exponential moving averages of close per symbol."""
    return I.ema_pair(_bars(spark, data_dir).select("symbol", "open_time", "close"),
                      "symbol", fast_span, slow_span).select(
        "symbol", "open_time", "close", "ema_fast", "ema_slow")


EMA_SQL = """
WITH RECURSIVE b AS (
  SELECT symbol, open_time, close,
         row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS rn
  FROM klines WHERE open IS NOT NULL AND close IS NOT NULL),
e AS (
  SELECT symbol, open_time, close, rn, close AS ema_fast, close AS ema_slow FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.open_time, b.close, b.rn,
         e.ema_fast + (2.0 / 26.0) * (b.close - e.ema_fast),
         e.ema_slow + (2.0 / 101.0) * (b.close - e.ema_slow)
  FROM e JOIN b ON b.symbol = e.symbol AND b.rn = e.rn + 1)
SELECT symbol, open_time, close, ema_fast, ema_slow FROM e
"""


def crossover_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend level per bar: +1 fast above slow, -1 below, 0 equal."""
    return I.crossover_signal(ema(spark, data_dir)).select("symbol", "open_time", "signal")


CROSSOVER_SIGNAL_SQL = f"""
SELECT symbol, open_time,
       CAST(CASE WHEN ema_fast > ema_slow THEN 1 WHEN ema_fast < ema_slow THEN -1 ELSE 0 END AS INTEGER)
         AS signal
FROM ({EMA_SQL})
"""


def rolling_zscore(spark: SparkSession, data_dir: str, window: int = I.Z_WINDOW) -> DataFrame:
    """Rolling mean, sample standard deviation and z-score of close over ``window`` bars."""
    return I.rolling_zscore(_bars(spark, data_dir), "symbol", window).select(
        "symbol", "open_time", "mean", "sd", "z")


ROLLING_ZSCORE_SQL = """
WITH w AS (
  SELECT symbol, open_time, close,
         count(*) OVER win AS n, avg(close) OVER win AS m, stddev_samp(close) OVER win AS s
  FROM klines WHERE open IS NOT NULL AND close IS NOT NULL
  WINDOW win AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 499 PRECEDING AND CURRENT ROW))
SELECT symbol, open_time,
       CASE WHEN n = 500 THEN m END AS mean,
       CASE WHEN n = 500 THEN s END AS sd,
       CASE WHEN n = 500 AND s <> 0 THEN (close - m) / s END AS z
FROM w
"""


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple return of close from the previous bar per symbol."""
    return I.returns(_bars(spark, data_dir)).select("symbol", "open_time", "ret")


RETURNS_SQL = """
SELECT symbol, open_time,
       close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY open_time), 0) - 1 AS ret
FROM klines WHERE open IS NOT NULL AND close IS NOT NULL
"""


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak of close and the drawdown from it per symbol."""
    return I.drawdown(_bars(spark, data_dir)).select("symbol", "open_time", "peak", "drawdown")


DRAWDOWN_SQL = """
WITH p AS (
  SELECT symbol, open_time, close,
         max(close) OVER (PARTITION BY symbol ORDER BY open_time
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM klines WHERE open IS NOT NULL AND close IS NOT NULL)
SELECT symbol, open_time, peak, (peak - close) / nullif(peak, 0) AS drawdown FROM p
"""


def forward_extremes(spark: SparkSession, data_dir: str, horizon: int = I.HORIZON,
                     threshold: float = I.THRESHOLD) -> DataFrame:
    """Highest and lowest close of the next bars and the threshold tests."""
    return I.forward_extremes(_bars(spark, data_dir), "symbol", horizon, threshold).select(
        "symbol", "open_time", "fwd_max", "fwd_min", "up", "down")


FORWARD_EXTREMES_SQL = """
WITH f AS (
  SELECT symbol, open_time, close,
         max(close) OVER win AS fwd_max, min(close) OVER win AS fwd_min
  FROM klines WHERE open IS NOT NULL AND close IS NOT NULL
  WINDOW win AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING))
SELECT symbol, open_time, fwd_max, fwd_min,
       coalesce(fwd_max > close * CAST(1.002 AS DOUBLE), false) AS up,
       coalesce(fwd_min < close * CAST(0.998 AS DOUBLE), false) AS down
FROM f
"""


def candle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive same-direction bars per symbol with length and move."""
    return T.candle_streaks(_bars(spark, data_dir))


def exhaustion_trends(spark: SparkSession, data_dir: str, horizon: int = I.HORIZON,
                      threshold: float = I.THRESHOLD) -> DataFrame:
    """Alternating trends per symbol that end when no new extreme lies ahead."""
    return T.exhaustion_trends(_bars(spark, data_dir), "symbol", horizon, threshold)


def move_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical cumulative counts of streak and trend moves per symbol."""
    bars = _bars(spark, data_dir)
    return T.move_cumulative_counts(T.candle_streaks(bars), T.exhaustion_trends(bars))


def move_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-move moments of streak and trend sizes per symbol."""
    bars = _bars(spark, data_dir)
    moves = T.streak_trend_moves(T.candle_streaks(bars), T.exhaustion_trends(bars))
    return T.move_moments(moves, ["symbol", "source"])


def move_histogram(spark: SparkSession, data_dir: str, bins: int = T.HIST_BINS) -> DataFrame:
    """Histogram of log streak moves per symbol in equal-width bins."""
    return T.move_histogram(T.candle_streaks(_bars(spark, data_dir)), "symbol", bins)


def trend_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between consecutive trends' sizes and signed moves per symbol."""
    return T.trend_autocorrelation(T.exhaustion_trends(_bars(spark, data_dir)))


def trend_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-trend size when direction repeats versus flips, per symbol."""
    return T.trend_transitions(T.exhaustion_trends(_bars(spark, data_dir)))


def _write(df: DataFrame, folder: str, name: str) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, name))


def streak_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streak study per symbol: streak count and log-move moments.

    Also writes the histogram and the streak cumulative counts as tables under
    ``out_dir`` (a fresh folder under the checkpoint root by default).
    """
    bars = _bars(spark, data_dir)
    streaks = T.candle_streaks(bars)
    folder = out_dir or new_work_dir(spark, "streak-study")
    _write(T.move_histogram(streaks), folder, "move_histogram")
    counts = T.move_cumulative_counts(streaks, T.exhaustion_trends(bars).limit(0))
    _write(counts, folder, "move_cumulative_counts")
    moments = T.move_moments(streaks.select("symbol", "move"), ["symbol"])
    n = streaks.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_streaks"))
    return n.join(moments, "symbol").select(
        "symbol", "n_streaks", "n_moves", "mean_log", "sd_log", "skew_log", "kurt_log", "max_move")


def trend_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trend study per symbol: count, log-move moments, autocorrelation, continuation.

    Also writes the trends table and the trend cumulative counts under ``out_dir``.
    """
    bars = _bars(spark, data_dir)
    trends = T.exhaustion_trends(bars)
    folder = out_dir or new_work_dir(spark, "trend-study")
    _write(trends, folder, "trends")
    trends = spark.read.parquet(os.path.join(folder, "trends"))
    counts = T.move_cumulative_counts(T.candle_streaks(bars).limit(0), trends)
    _write(counts, folder, "move_cumulative_counts")
    n = trends.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_trends"))
    moments = T.move_moments(trends.select("symbol", F.col("abs_move_pct").alias("move")), ["symbol"])
    return (n.join(moments, "symbol")
            .join(T.trend_autocorrelation(trends), "symbol")
            .join(T.trend_transitions(trends), "symbol")
            .select("symbol", "n_trends", "n_moves", "mean_log", "sd_log", "skew_log", "kurt_log",
                    "max_move", "corr_log_abs", "corr_move", "next_same", "next_flip"))
