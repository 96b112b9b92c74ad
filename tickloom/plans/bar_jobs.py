"""Bar and order-flow jobs over the stored trade table.

Each job takes ``(spark, data_dir, ...)``, reads the stored tables under
``data_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their own names; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.exprs import MINUTE_MS
from tickloom.operators import bars
from tickloom.sources.tables import read_trades
from tickloom.session import apply_job_conf

DEFAULT_RESAMPLE_MS = 300_000


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_trades(spark, data_dir)


def candles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV candles per symbol from stored trades."""
    return bars.candles(_trades(spark, data_dir), MINUTE_MS)


CANDLES_1M_SQL = """
SELECT symbol,
       ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS minute_ts,
       first(price ORDER BY ts_ms, trade_id) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY ts_ms, trade_id) AS close,
       sum(qty) AS volume
FROM agg_trades
GROUP BY 1, 2
"""


def cvd_candles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLC bars of cumulative volume delta, absolute from 0 per symbol."""
    return bars.cvd_candles(_trades(spark, data_dir))


CVD_CANDLES_1M_SQL = """
WITH t AS (
  SELECT symbol, ts_ms, trade_id,
         ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS minute_ts,
         sum(CASE WHEN is_buyer_maker THEN -qty ELSE qty END)
           OVER (PARTITION BY symbol ORDER BY ts_ms, trade_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cvd
  FROM agg_trades)
SELECT symbol, minute_ts,
       first(cvd ORDER BY ts_ms, trade_id) AS open,
       max(cvd) AS high, min(cvd) AS low,
       last(cvd ORDER BY ts_ms, trade_id) AS close
FROM t GROUP BY 1, 2
"""


def running_cvd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored trade with its signed delta and running CVD."""
    return bars.running_cvd(_trades(spark, data_dir))


RUNNING_CVD_SQL = """
SELECT symbol, trade_id, ts_ms,
       CASE WHEN is_buyer_maker THEN -qty ELSE qty END AS delta,
       sum(CASE WHEN is_buyer_maker THEN -qty ELSE qty END)
         OVER (PARTITION BY symbol ORDER BY ts_ms, trade_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cvd
FROM agg_trades
"""


def signed_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade's quantity signed by aggressor side."""
    return bars.signed_deltas(_trades(spark, data_dir))


SIGNED_DELTA_SQL = """
SELECT symbol, trade_id, CASE WHEN is_buyer_maker THEN -qty ELSE qty END AS delta
FROM agg_trades
"""


def resample_candles(spark: SparkSession, data_dir: str,
                     interval_ms: int = DEFAULT_RESAMPLE_MS) -> DataFrame:
    """Price candles at any whole-minute interval, epoch-aligned, straight from trades."""
    _check_interval(interval_ms)
    return bars.candles(_trades(spark, data_dir), interval_ms)


RESAMPLE_CANDLES_SQL = """
SELECT symbol,
       ts_ms - (((ts_ms % 300000) + 300000) % 300000) AS minute_ts,
       first(price ORDER BY ts_ms, trade_id) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY ts_ms, trade_id) AS close,
       sum(qty) AS volume
FROM agg_trades GROUP BY 1, 2
"""


def resample_cvd(spark: SparkSession, data_dir: str,
                 interval_ms: int = DEFAULT_RESAMPLE_MS) -> DataFrame:
    """CVD bars at any whole-minute interval, resampled from one-minute CVD bars."""
    _check_interval(interval_ms)
    return bars.resample_cvd_bars(bars.cvd_candles(_trades(spark, data_dir)), interval_ms)


RESAMPLE_CVD_SQL = """
WITH t AS (
  SELECT symbol, ts_ms, trade_id,
         ts_ms - (((ts_ms % 300000) + 300000) % 300000) AS minute_ts,
         sum(CASE WHEN is_buyer_maker THEN -qty ELSE qty END)
           OVER (PARTITION BY symbol ORDER BY ts_ms, trade_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cvd
  FROM agg_trades)
SELECT symbol, minute_ts,
       first(cvd ORDER BY ts_ms, trade_id) AS open,
       max(cvd) AS high, min(cvd) AS low,
       last(cvd ORDER BY ts_ms, trade_id) AS close
FROM t GROUP BY 1, 2
"""


def volume_profile(spark: SparkSession, data_dir: str, bucket_size: float = 0.01) -> DataFrame:
    """Traded quantity per price bucket for each symbol over all stored trades."""
    return bars.volume_profile(_trades(spark, data_dir), bucket_size)


VOLUME_PROFILE_SQL = """
SELECT symbol, floor(price / 0.01) * 0.01 AS price, sum(qty) AS volume
FROM agg_trades GROUP BY symbol, floor(price / 0.01)
"""


def trade_coverage(spark: SparkSession, data_dir: str,
                   symbols: list[str] | None = None) -> DataFrame:
    """Earliest and latest stored trade time per symbol (optionally for listed symbols)."""
    return bars.coverage(_trades(spark, data_dir), symbols)


TRADE_COVERAGE_SQL = """
SELECT symbol, min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms FROM agg_trades GROUP BY 1
"""


def cvd_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol CVD carry: total delta and last trade time."""
    return bars.cvd_state(_trades(spark, data_dir))


CVD_STATE_SQL = """
SELECT symbol, sum(CASE WHEN is_buyer_maker THEN -qty ELSE qty END) AS last_cvd,
       max(ts_ms) AS last_ts_ms
FROM agg_trades GROUP BY 1
"""


def align_price_cvd(spark: SparkSession, data_dir: str,
                    interval_ms: int = DEFAULT_RESAMPLE_MS) -> DataFrame:
    """Price and CVD bars side by side at one interval (full outer on symbol and bucket).

    One trade shuffle builds both one-minute tables; both sides are then
    resampled from those bars.
    """
    _check_interval(interval_ms)
    minute = bars.minute_bars(_trades(spark, data_dir))
    price = bars.resample_price(minute, interval_ms)
    cvd = bars.resample_cvd_bars(
        minute.select("symbol", "minute_ts", *[F.col(f"cvd_{k}").alias(k) for k in bars.CVD_AGGS]),
        interval_ms)
    return bars.align_price_cvd(price, cvd)


ALIGN_PRICE_CVD_SQL = f"""
WITH p AS ({RESAMPLE_CANDLES_SQL}), c AS ({RESAMPLE_CVD_SQL})
SELECT coalesce(p.symbol, c.symbol) AS symbol, coalesce(p.minute_ts, c.minute_ts) AS minute_ts,
       p.open, p.high, p.low, p.close, p.volume,
       c.open AS cvd_open, c.high AS cvd_high, c.low AS cvd_low, c.close AS cvd_close
FROM p FULL OUTER JOIN c ON p.symbol = c.symbol AND p.minute_ts = c.minute_ts
"""


def chart_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles in chart shape (epoch seconds, volume default 0, up flag)."""
    return bars.chart_bars(bars.candles(_trades(spark, data_dir)))


CHART_BARS_SQL = f"""
SELECT symbol, CAST(floor(minute_ts / 1000) AS BIGINT) AS time, open, high, low, close,
       coalesce(volume, 0.0) AS volume, close >= open AS up
FROM ({CANDLES_1M_SQL})
"""


def scan_trades(spark: SparkSession, data_dir: str, symbol: str = "QORVAXUSDT",
                start_ms: int | None = 1739404800000, end_ms: int | None = 1739491199999) -> DataFrame:
    """Stored trades of one symbol in an inclusive range, ordered by (ts_ms, trade_id).

    The symbol and range filters reach the Parquet scan as pushed filters.
    """
    sym = symbol.strip().upper()
    t = _trades(spark, data_dir)
    return (t.where((F.col("symbol") == sym) & bars.between_inclusive(F.col("ts_ms"), start_ms, end_ms))
            .orderBy("ts_ms", "trade_id"))


SCAN_TRADES_SQL = """
SELECT * FROM agg_trades
WHERE symbol = 'QORVAXUSDT' AND ts_ms BETWEEN 1739404800000 AND 1739491199999
ORDER BY ts_ms, trade_id
"""


def scan_bars(spark: SparkSession, data_dir: str, symbol: str = "QORVAXUSDT",
              start_ms: int = 1739404800000, end_ms: int = 1739491199999) -> DataFrame:
    """One-minute candles of one symbol with start <= minute_ts <= end, ascending.

    Filtering trades to the symbol and to whole minutes of the range before
    aggregating gives the same bars as filtering the stored bar table.
    """
    sym = symbol.strip().upper()
    lo = int(start_ms) - (int(start_ms) % MINUTE_MS)
    if lo < int(start_ms):
        lo += MINUTE_MS
    hi_minute = int(end_ms) - (int(end_ms) % MINUTE_MS)
    t = _trades(spark, data_dir).where(
        (F.col("symbol") == sym) & F.col("ts_ms").between(lo, hi_minute + MINUTE_MS - 1))
    return bars.candles(t).orderBy("minute_ts")


SCAN_BARS_SQL = f"""
SELECT * FROM ({CANDLES_1M_SQL})
WHERE symbol = 'QORVAXUSDT' AND minute_ts BETWEEN 1739404800000 AND 1739491199999
ORDER BY minute_ts
"""


def history_page(spark: SparkSession, data_dir: str, symbol: str = "QORVAXUSDT",
                 interval_ms: int = 3_600_000, earliest_ms: int = 1740096000000,
                 limit: int = 200) -> DataFrame:
    """The page of older bars just before a chart's earliest bar: buckets holding
    trades in ``[earliest - limit * interval, earliest - 1]``."""
    _check_interval(interval_ms)
    if limit <= 0:
        raise ValueError("limit must be positive")
    sym = symbol.strip().upper()
    lo = int(earliest_ms) - int(limit) * int(interval_ms)
    t = _trades(spark, data_dir).where(
        (F.col("symbol") == sym) & F.col("ts_ms").between(lo, int(earliest_ms) - 1))
    return bars.candles(t, interval_ms)


HISTORY_PAGE_SQL = """
SELECT symbol,
       ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS minute_ts,
       first(price ORDER BY ts_ms, trade_id) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY ts_ms, trade_id) AS close,
       sum(qty) AS volume
FROM agg_trades
WHERE symbol = 'QORVAXUSDT' AND ts_ms BETWEEN 1740096000000 - 200 * 3600000 AND 1740096000000 - 1
GROUP BY 1, 2
"""


def _check_interval(interval_ms: int) -> None:
    if int(interval_ms) <= 0 or int(interval_ms) % MINUTE_MS:
        raise ValueError("interval must be a positive whole number of minutes in milliseconds")

