"""How each symbol's CVD carry changed with every load of trades.

No load is replayed. Each copy of a trade counts from its load until the load that replaces
it, so the carry after a load is a running sum of copies that began minus copies that ended.
The last trade time is a maximum, which can't be taken back: copies that are never replaced
give a running maximum, and the others are filed under aligned blocks of 1, 2, 4, ... loads
that make up their interval, so that each load looks up one block of every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.exprs import signed_delta

BLOCK_SIZES = 40  # powers of two, up to more loads than any symbol has
NUMBERED_AT_ONCE = 1 << 16


def numbered(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Adds ``number``: the place of each row among those of its key, from 0, by an integer column.

    Rows are counted in blocks of ``order`` first, so no task sorts all rows of a frequent key.
    """
    rows = rows.withColumn("_block", F.floor(F.col(order) / NUMBERED_AT_ONCE))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(key, "_block").count().select(key, "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(key, "_block").orderBy(order))
    return rows.withColumn("number", place).join(before, [key, "_block"]).withColumn(
        "number", F.col("_before") + F.col("number") - 1).drop("_block", "_before")


def _latest_replaced(copies: DataFrame, loads: DataFrame) -> DataFrame:
    """``symbol, seq, replaced_ts``: the latest time after each load among copies that a later load replaces."""
    sizes = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1))).alias("size")
    spans = copies.where("until is not null").groupBy("symbol", "seq", "until").agg(F.max("ts_ms").alias("ts_ms")).select("*", sizes)
    first, end = F.expr("shiftright(seq + shiftleft(1L, size) - 1, size)"), F.expr("shiftright(until, size)")
    ends = F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("end") % 2 == 1, F.col("end") - 1))
    blocks = (spans.withColumn("first", first).withColumn("end", end).where("first < end")
              .select("symbol", "size", F.explode(ends).alias("block"), "ts_ms").where("block is not null")
              .groupBy("symbol", "size", "block").agg(F.max("ts_ms").alias("ts_ms")))
    return (loads.select("symbol", "seq", sizes).withColumn("block", F.expr("shiftright(seq, size)"))
            .join(blocks, ["symbol", "size", "block"]).groupBy("symbol", "seq").agg(F.max("ts_ms").alias("replaced_ts")))


def carry_history(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per load and symbol with the carry before and after it, numbered by ``seq`` from 1.

    ``loaded``: trades with ``kind`` and ``load`` naming their load, a comparable ``place`` that
    orders a symbol's loads, and ``line``, their order within the load. A loaded trade replaces
    the one held with its id; within a load the last copy wins. Loaded rows without an id or a
    time can't be held: they are counted in ``n_trades`` but change nothing. A symbol without
    trades has a carry of 0 and no last time.
    """
    by_seq = Window.partitionBy("symbol").orderBy("seq")
    so_far = by_seq.rowsBetween(Window.unboundedPreceding, 0)
    loads = (loaded.groupBy("symbol", "place").agg(F.first("kind").alias("kind"), F.first("load").alias("load"), F.count("*").alias("n_trades"))
             .withColumn("seq", F.row_number().over(Window.partitionBy("symbol").orderBy("place")).cast("long")))
    newest = (loaded.where("trade_id is not null and ts_ms is not null").groupBy("symbol", "trade_id", "place")
              .agg(F.max_by(F.struct(signed_delta().alias("delta"), "ts_ms"), "line").alias("copy"))
              .join(loads.select("symbol", "place", "seq"), ["symbol", "place"]).select("symbol", "trade_id", "seq", "copy.*"))
    keys = newest.select("symbol", "trade_id", F.lit(True).alias("replaced")).distinct()
    base = (stored.select("symbol", "trade_id", F.lit(0).cast("long").alias("seq"), signed_delta().alias("delta"), "ts_ms")
            .join(keys, ["symbol", "trade_id"], "left"))
    start = base.groupBy("symbol").agg(F.sum("delta").alias("start_cvd"), F.max("ts_ms").alias("start_ts"),
                                       F.max(F.when(F.col("replaced").isNull(), F.col("ts_ms"))).alias("kept_ts"))

    copies = newest.unionByName(base.where("replaced").drop("replaced")).withColumn(
        "until", F.lead("seq").over(Window.partitionBy("symbol", "trade_id").orderBy("seq")))
    begun = copies.where("seq > 0").select("symbol", "seq", "delta", F.when(F.col("until").isNull(), F.col("ts_ms")).alias("ts_ms"))
    ended = copies.where("until is not null").select("symbol", F.col("until").alias("seq"), -F.col("delta"), F.lit(None).cast("long"))
    changes = begun.union(ended).groupBy("symbol", "seq").agg(F.sum("delta").alias("change"), F.max("ts_ms").alias("lasting_ts"))

    after = (loads.join(changes, ["symbol", "seq"], "left").join(_latest_replaced(copies, loads), ["symbol", "seq"], "left")
             .join(start, "symbol", "left")
             .withColumn("cvd_after", F.coalesce("start_cvd", F.lit(0.0)) + F.coalesce(F.sum("change").over(so_far), F.lit(0.0)))
             .withColumn("last_ts_after", F.greatest("kept_ts", F.max("lasting_ts").over(so_far), "replaced_ts")))
    is_first = F.col("seq") == 1
    return after.select(
        "symbol", "seq", "kind", "load", "n_trades",
        F.when(is_first, F.coalesce("start_cvd", F.lit(0.0))).otherwise(F.lag("cvd_after").over(by_seq)).alias("cvd_before"), "cvd_after",
        F.when(is_first, F.col("start_ts")).otherwise(F.lag("last_ts_after").over(by_seq)).alias("last_ts_before"), "last_ts_after")
