"""Candle streaks, exhaustion trends and the statistics the studies report on them.

Both segmentations are pure window functions per symbol; no row-at-a-time code.

Exhaustion trends in window form: at row i the next direction is +1 when only
``up_i`` holds, -1 when only ``down_i`` holds, unchanged when both hold and
flipped when neither does. So the direction of row i is the last value set
before it (or the first direction) times -1 for every "neither" row since, and
trends are the runs of equal direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.indicators import HORIZON, THRESHOLD, forward_extremes

HIST_BINS = 100
LOG_EPS = 1e-12


def candle_streaks(bars: DataFrame, key: str = "symbol") -> DataFrame:
    """Runs of same-direction bars with length and relative move.

    Direction is the sign of close - open; a doji takes the previous bar's
    direction and leading dojis belong to no streak. ``move`` is
    ``abs(last close - first open) / first open``. A series of dojis only gives
    one row with direction 0 over all its bars and move 0.
    """
    w = Window.partitionBy(key).orderBy("open_time")
    raw = F.signum(F.col("close") - F.col("open")).cast("int")
    d = bars.select(key, "open_time", "open", "close", raw.alias("raw"))
    d = d.withColumn("dir", F.last(F.when(F.col("raw") != 0, F.col("raw")), ignorenulls=True)
                     .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prev = F.lag("dir").over(w)
    d = d.withColumn("_new", F.when(F.col("dir").isNotNull() & (prev.isNull() | (prev != F.col("dir"))), 1)
                     .otherwise(0))
    d = d.withColumn("streak_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    streaks = (d.where(F.col("dir").isNotNull())
               .groupBy(key, "streak_no")
               .agg(F.first("dir").alias("direction"),
                    F.min("open_time").alias("start_time"), F.max("open_time").alias("end_time"),
                    F.count(F.lit(1)).alias("n_bars"),
                    F.min_by("open", "open_time").alias("_first_open"),
                    F.max_by("close", "open_time").alias("_last_close"))
               .select(key, F.col("streak_no").cast("bigint"), F.col("direction").cast("int"),
                       "start_time", "end_time", "n_bars",
                       F.try_divide(F.abs(F.col("_last_close") - F.col("_first_open")),
                                    F.col("_first_open")).alias("move")))
    flat = (bars.groupBy(key)
            .agg(F.max(F.abs(F.signum(F.col("close") - F.col("open")))).alias("_any"),
                 F.min("open_time").alias("start_time"), F.max("open_time").alias("end_time"),
                 F.count(F.lit(1)).alias("n_bars"))
            .where(F.col("_any") == 0)
            .select(key, F.lit(1).cast("bigint").alias("streak_no"), F.lit(0).alias("direction"),
                    "start_time", "end_time", "n_bars", F.lit(0.0).alias("move")))
    return streaks.unionByName(flat)


def _parity_sign(n):
    """+1 for an even count, -1 for an odd one."""
    return F.when(F.pmod(n, F.lit(2)) == 0, F.lit(1)).otherwise(F.lit(-1))


def exhaustion_trends(bars: DataFrame, key: str = "symbol", horizon: int = HORIZON,
                      threshold: float = THRESHOLD) -> DataFrame:
    """Alternating trends that end when no new extreme lies within ``horizon`` rows.

    Look-ahead segmentation for research; it must not be used as a trading signal.
    """
    w = Window.partitionBy(key).orderBy("open_time")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    fx = forward_extremes(bars.select(key, "open_time", "close"), key, horizon, threshold)
    change = F.signum(F.col("close") - F.lag("close").over(w))
    d = (fx.withColumn("idx", F.row_number().over(w) - 1)
         .withColumn("_chg", F.when(change != 0, change)))
    d = d.withColumn("_first_dir", F.first("_chg", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    setv = (F.when(F.col("up") & ~F.col("down"), F.lit(1))
            .when(F.col("down") & ~F.col("up"), F.lit(-1)))
    flip = F.when(~F.col("up") & ~F.col("down"), 1).otherwise(0)
    d = d.withColumn("_set", setv).withColumn("_flip", flip)
    d = d.withColumn("_cumflip", F.sum("_flip").over(upto))
    prev_flips = F.coalesce(F.lag("_cumflip").over(w), F.lit(0))
    last_set = F.last("_set", ignorenulls=True).over(before)
    last_set_flips = F.last(F.when(F.col("_set").isNotNull(), F.col("_cumflip")), ignorenulls=True).over(before)
    d = d.withColumn("_prev_flips", prev_flips).withColumn("_ls", last_set).withColumn("_lsf", last_set_flips)
    direction = (F.when(F.col("idx") == 0, F.col("_first_dir"))
                 .when(F.col("_ls").isNotNull(), F.col("_ls") * _parity_sign(F.col("_prev_flips") - F.col("_lsf")))
                 .otherwise(F.col("_first_dir") * _parity_sign(F.col("_prev_flips"))))
    d = d.withColumn("direction", direction.cast("int"))
    d = d.withColumn("_new", F.when(F.lag("direction").over(w).isNull()
                                    | (F.lag("direction").over(w) != F.col("direction")), 1).otherwise(0))
    d = d.withColumn("trend_no", F.sum("_new").over(upto).cast("bigint"))
    d = d.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    trends = (d.where(F.col("_first_dir").isNotNull() & (F.col("_n") >= 2))
              .groupBy(key, "trend_no")
              .agg(F.first("direction").alias("direction"),
                   F.min("idx").alias("start_idx"), F.max("idx").alias("end_idx"),
                   F.min("open_time").alias("start_time"), F.max("open_time").alias("end_time"),
                   F.min_by("close", "idx").alias("start_price"),
                   F.max_by("close", "idx").alias("end_price"),
                   F.max("_n").alias("_n")))
    trends = trends.where(F.col("start_idx") != F.col("_n") - 1)
    move = F.col("direction") * F.try_divide(F.col("end_price") - F.col("start_price"), F.col("start_price"))
    return trends.select(key, "trend_no", F.col("direction").cast("int"),
                         F.col("start_idx").cast("bigint"), F.col("end_idx").cast("bigint"),
                         "start_time", "end_time", "start_price", "end_price",
                         move.alias("move_pct"), F.abs(move).alias("abs_move_pct"))


def move_cumulative_counts(streaks: DataFrame, trends: DataFrame, key: str = "symbol") -> DataFrame:
    """Moves ascending per series and source with counts 1..n (streak zeros dropped)."""
    s = streaks.where(F.col("move") != 0).select(key, F.lit("streak").alias("source"),
                                                 "move", "start_time")
    t = trends.select(key, F.lit("trend").alias("source"), F.col("abs_move_pct").alias("move"),
                      "start_time")
    both = s.unionByName(t)
    w = Window.partitionBy(key, "source").orderBy("move", "start_time")
    return both.select(key, "source", F.row_number().over(w).cast("bigint").alias("n"), "move")


def move_moments(moves: DataFrame, keys: list[str]) -> DataFrame:
    """Log-move moments over moves above 0: count, mean, population sd, biased
    skewness, excess kurtosis, and the largest move."""
    pos = F.col("move") > 0
    x = F.when(pos, F.log(F.col("move")))
    agg = moves.groupBy(*keys).agg(
        F.count(x).alias("n_moves"),
        F.avg(x).alias("mean_log"),
        F.stddev_pop(x).alias("sd_log"),
        F.skewness(x).alias("_skew"),
        F.kurtosis(x).alias("_kurt"),
        F.var_pop(x).alias("_m2"),
        F.max(F.when(pos, F.col("move"))).alias("max_move"),
    )
    ok = F.col("_m2") > 0
    return agg.select(*keys, "n_moves", "mean_log", "sd_log",
                      F.when(ok, F.col("_skew")).alias("skew_log"),
                      F.when(ok, F.col("_kurt")).alias("kurt_log"), "max_move")


def streak_trend_moves(streaks: DataFrame, trends: DataFrame, key: str = "symbol") -> DataFrame:
    s = streaks.select(key, F.lit("streak").alias("source"), "move")
    t = trends.select(key, F.lit("trend").alias("source"), F.col("abs_move_pct").alias("move"))
    return s.unionByName(t)


def move_histogram(streaks: DataFrame, key: str = "symbol", bins: int = HIST_BINS) -> DataFrame:
    """Counts of ln(move) in ``bins`` equal-width bins from min to max; last bin closed."""
    x = streaks.where(F.col("move") > 0).select(key, F.log("move").alias("x"))
    rng = x.groupBy(key).agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                             F.count(F.lit(1)).alias("n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (x.join(rng, key)
              .where(F.col("hi") > F.col("lo"))
              .select(key, F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins))
                      .cast("int").alias("bin")))
    counts = binned.groupBy(key, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = (rng.where(F.col("hi") > F.col("lo"))
            .select(key, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    wide = (grid.join(counts, [key, "bin"], "left")
            .select(key, F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
    single = (rng.where(F.col("hi") == F.col("lo"))
              .select(key, F.lit(1).alias("bin"), F.col("lo").alias("lower"), F.col("lo").alias("upper"),
                      F.col("n").cast("bigint").alias("count")))
    return wide.unionByName(single)


def _pairs(trends: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("trend_no")
    return trends.select(
        key, "direction", "abs_move_pct", "move_pct",
        F.lead("direction").over(w).alias("next_dir"),
        F.lead("abs_move_pct").over(w).alias("next_abs"),
        F.lead("move_pct").over(w).alias("next_move"))


def _corr(a: str, b: str):
    cond = F.col(a).isNotNull() & F.col(b).isNotNull()
    av, bv = F.when(cond, F.col(a)), F.when(cond, F.col(b))
    denom = F.stddev_pop(av) * F.stddev_pop(bv)
    return F.when(F.count(av) >= 2, F.try_divide(F.covar_pop(av, bv), denom))


def trend_autocorrelation(trends: DataFrame, key: str = "symbol") -> DataFrame:
    """Correlation of consecutive trends' log sizes and signed moves."""
    p = _pairs(trends, key).select(
        key,
        F.log(F.col("abs_move_pct") + F.lit(LOG_EPS)).alias("a"),
        F.log(F.col("next_abs") + F.lit(LOG_EPS)).alias("b"),
        F.col("move_pct").alias("c"), F.col("next_move").alias("d"),
        F.col("next_dir").isNotNull().alias("has_next"))
    return p.groupBy(key).agg(
        F.count(F.when(F.col("has_next") & F.col("a").isNotNull() & F.col("b").isNotNull(), 1))
        .alias("n_pairs"),
        _corr("a", "b").alias("corr_log_abs"),
        _corr("c", "d").alias("corr_move"))


def trend_transitions(trends: DataFrame, key: str = "symbol") -> DataFrame:
    """Mean next-trend size when direction repeats and when it flips."""
    p = _pairs(trends, key)
    return p.groupBy(key).agg(
        F.avg(F.when(F.col("next_dir") == F.col("direction"), F.col("next_abs"))).alias("next_same"),
        F.avg(F.when(F.col("next_dir") != F.col("direction"), F.col("next_abs"))).alias("next_flip"))
