"""Range joins, as-of lookups and per-request "last n rows", without pairwise blow-up.

A request that covers a time range must meet only the rows inside that range.
Joining on the symbol alone and filtering afterwards would pair every request
with a symbol's whole history, so requests are exploded into fixed-width time
bins and joined on (symbol, bin); the exact bounds are then a filter. The work
is proportional to the rows actually inside the ranges (plus one bin of slack
on each side).

"Last n rows up to a cut" uses a running row number per series: one window
gives every series row its index k and every probe the count K of rows at or
before its cut, and the answer is the index range (K - n, K], joined the same
binned way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.exprs import DAY_MS

INDEX_BIN = 1024


def explode_bins(df: DataFrame, lo: Column, hi: Column, width: int, name: str = "bin") -> DataFrame:
    """One row per ``width``-wide bin that ``[lo, hi]`` touches (rows with lo > hi vanish)."""
    lo_b = F.floor(lo / F.lit(width)).cast("bigint")
    hi_b = F.floor(hi / F.lit(width)).cast("bigint")
    return (df.where(lo <= hi)
            .withColumn(name, F.explode(F.sequence(lo_b, hi_b))))


def range_join(rows: DataFrame, ranges: DataFrame, keys: list[str], time_col: str,
               lo_col: str, hi_col: str, width: int = DAY_MS) -> DataFrame:
    """Pair each row with every range of the same keys whose ``[lo, hi]`` holds its time.

    ``ranges`` must not share column names with ``rows`` apart from ``keys``.
    """
    binned = explode_bins(ranges, F.col(lo_col), F.col(hi_col), width, "_bin")
    tagged = rows.withColumn("_bin", F.floor(F.col(time_col) / F.lit(width)).cast("bigint"))
    return (tagged.join(binned, [*keys, "_bin"])
            .where(F.col(time_col).between(F.col(lo_col), F.col(hi_col)))
            .drop("_bin"))


def asof_before(series: DataFrame, probes: DataFrame, keys: list[str], time_col: str,
                value_col: str, probe_id: str, strict: bool = True) -> DataFrame:
    """For each probe, the value of the latest series row before its time.

    ``probes`` holds ``probe_id``, ``keys`` and ``time_col``. Probes and series
    rows are unioned and ordered per key; a probe sorts before a series row at
    the same time when ``strict`` (so that row is excluded), after it otherwise.
    Returns ``probe_id`` and ``value_col`` (null when nothing precedes).
    """
    probe_rank = 0 if strict else 2
    s = series.select(*keys, time_col, F.col(value_col).alias("_v"),
                      F.lit(1).alias("_rank"), F.lit(None).cast(probes.schema[probe_id].dataType).alias(probe_id))
    p = probes.select(*keys, time_col, F.lit(None).cast("double").alias("_v"),
                      F.lit(probe_rank).alias("_rank"), probe_id)
    w = (Window.partitionBy(*keys).orderBy(time_col, "_rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = s.unionByName(p).withColumn("_last", F.last("_v", ignorenulls=True).over(w))
    return both.where(F.col("_rank") == probe_rank).select(probe_id, F.col("_last").alias(value_col))


def last_n_rows(series: DataFrame, probes: DataFrame, keys: list[str], probe_id: str,
                time_col: str = "minute_ts") -> DataFrame:
    """The last ``n`` series rows with ``time_col <= cut`` for every probe.

    ``series`` holds ``keys``, ``time_col`` and value columns. ``probes`` holds
    ``probe_id``, ``keys``, ``cut`` and ``n``. Returns ``probe_id`` with the
    chosen series rows.
    """
    value_cols = [c for c in series.columns if c not in keys and c != time_col]
    s = series.select(*keys, time_col, *value_cols, F.lit(1).alias("_is_row"),
                      F.lit(None).cast(probes.schema[probe_id].dataType).alias(probe_id),
                      F.lit(None).cast("int").alias("_n"))
    p = probes.select(*keys, F.col("cut").alias(time_col),
                      *[F.lit(None).cast(series.schema[c].dataType).alias(c) for c in value_cols],
                      F.lit(0).alias("_is_row"), probe_id, F.col("n").cast("int").alias("_n"))
    w = (Window.partitionBy(*keys).orderBy(time_col, F.col("_is_row").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = s.unionByName(p).withColumn("_k", F.sum("_is_row").over(w))
    rows = (numbered.where(F.col("_is_row") == 1)
            .select(*keys, time_col, *value_cols, "_k",
                    F.floor((F.col("_k") - 1) / INDEX_BIN).cast("bigint").alias("_bin")))
    wants = (numbered.where((F.col("_is_row") == 0) & (F.col("_n") > 0) & (F.col("_k") > 0))
             .select(*keys, probe_id,
                     F.greatest(F.col("_k") - F.col("_n") + 1, F.lit(1)).alias("_lo"),
                     F.col("_k").alias("_hi")))
    wants = explode_bins(wants, F.col("_lo") - 1, F.col("_hi") - 1, INDEX_BIN, "_bin")
    return (rows.join(wants, [*keys, "_bin"])
            .where(F.col("_k").between(F.col("_lo"), F.col("_hi")))
            .select(probe_id, *keys, time_col, *value_cols))


def merged_ranges(ranges: DataFrame, keys: list[str], lo_col: str, hi_col: str) -> DataFrame:
    """The ranges of the same keys with overlapping ones made one, so that no time lies in two."""
    by_start = Window.partitionBy(*keys).orderBy(lo_col)
    reached = F.max(hi_col).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col(lo_col) > reached, F.lit(True)).cast("int")
    return (ranges.where(F.col(lo_col) <= F.col(hi_col)).withColumn("_apart", apart)
            .withColumn("_group", F.sum("_apart").over(by_start))  # counts all that start alike
            .groupBy(*keys, "_group").agg(F.min(lo_col).alias(lo_col), F.max(hi_col).alias(hi_col)).drop("_group"))


def range_semi_join(rows: DataFrame, ranges: DataFrame, keys: list[str], time_col: str,
                    lo_col: str, hi_col: str, width: int = DAY_MS) -> DataFrame:
    """Rows whose time lies in at least one range of the same keys (each row once)."""
    binned = explode_bins(ranges.select(*keys, lo_col, hi_col), F.col(lo_col), F.col(hi_col),
                          width, "_bin").withColumnRenamed(lo_col, "_lo").withColumnRenamed(hi_col, "_hi")
    tagged = rows.withColumn("_bin", F.floor(F.col(time_col) / F.lit(width)).cast("bigint"))
    cond = [tagged[k] == binned[k] for k in keys] + [
        tagged["_bin"] == binned["_bin"],
        tagged[time_col] >= binned["_lo"], tagged[time_col] <= binned["_hi"]]
    return tagged.join(binned, cond, "left_semi").drop("_bin")
