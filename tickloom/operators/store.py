"""Stored trades and one-minute bars that numbered loads keep current.

Both are a base and, for every load, one partition of what it changed. A load costs as
much as it brings: nothing stored is copied or rewritten. Reads take the newest copy of
each trade, whichever day it falls on, so a trade that moves to another day leaves no
trace under the old one. Loads that are repeated, as after a restart, write the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.exprs import MINUTE_MS, bucket_start
from tickloom.operators import bars as B
from tickloom.operators.marks import BLOCK_BITS, SET_FIELDS, block_of, in_set, number_set
from tickloom.session import checkpoint_root
from tickloom.sources.tables import TRADE_COLUMNS

TRADE_KEY = ["symbol", "trade_id"]
PRECEDENCE_FIELDS = ["src_tier", "src_name", "src_seq", "src_sub"]
VALUES = ["price", "qty", "ts_ms", "is_buyer_maker"]
VERSION = [*PRECEDENCE_FIELDS, *VALUES]

_TRADE = ("symbol string, trade_id bigint, src_tier int, src_name string, src_seq bigint, src_sub bigint, "
          "price double, qty double, ts_ms bigint, is_buyer_maker boolean")
LANDED_SCHEMA = f"{_TRADE}, n_copies bigint, load int"
CHANGE_SCHEMA = f"{_TRADE}, before struct<price: double, qty: double, ts_ms: bigint, is_buyer_maker: boolean>, load int"
BAR_VALUES = [*B.PRICE_AGGS, *(f"l_{k}" for k in B.CVD_AGGS)]
BAR_SCHEMA = f"symbol string, minute_ts bigint, {', '.join(f'{c} double' for c in BAR_VALUES)}, last_ts_ms bigint, load int"
CHART_VALUES = [*B.PRICE_AGGS, *(f"cvd_{k}" for k in B.CVD_AGGS)]
CARRY_SCHEMA = "symbol string, last_cvd double, last_ts_ms bigint, load int"
MINUTE_SCHEMA = "symbol string, minute_ts bigint, load int"
SET_SCHEMA = f"{SET_FIELDS}, load int"


def keep_last(df: DataFrame, keys: list[str], precedence: Column) -> DataFrame:
    """One row per key: the row with the greatest ``precedence`` wins whole.

    ``precedence`` must order every pair of candidate rows (ties are broken by
    nothing else), e.g. a struct of (source tier, archive name, line number).
    """
    w = Window.partitionBy(*keys).orderBy(precedence.desc())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into ``spark.checkpoint.dir`` (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def precedence(tier: int, name: Column | None = None, seq: Column | None = None,
               sub: Column | None = None) -> list[Column]:
    """Source precedence columns: tier, then name, sequence and sub-sequence (greatest wins)."""
    return [F.lit(int(tier)).alias("src_tier"),
            (name if name is not None else F.lit("")).cast("string").alias("src_name"),
            (seq if seq is not None else F.lit(0)).cast("bigint").alias("src_seq"),
            (sub if sub is not None else F.lit(0)).cast("bigint").alias("src_sub")]


class LoadTable:
    """A Parquet table with one partition for each load."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self._write(spark.createDataFrame([], schema), "append")  # a table without loads can be read, too

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("load").parquet(self.path))

    def write(self, rows: DataFrame, load: int, *order: str) -> None:
        rows = rows.withColumn("load", F.lit(load))
        self._write(rows.sortWithinPartitions("load", *order), "overwrite")

    def read(self, load: int | None = None) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows if load is None else rows.where(F.col("load") == load)


class TradeStore:
    """Trades by (symbol, trade_id): the base ``trades``, which are only read, and loads.

    Every copy has the precedence of its source (see :func:`precedence`), and the greatest
    one counts, so loads give the same trades in any order. Bounds on time and trade id
    reach the scan of the base, where they skip row groups. Each load notes the blocks of ids
    that it brought, and in them the ids that replace those of the base: only trades of the base
    in such blocks are compared with the load, and reads leave out the replaced ones where they
    lie. The notes are a small table, which Spark can send to all tasks.
    """

    def __init__(self, trades: DataFrame, path: str):
        self.base = trades.select(*TRADE_COLUMNS)
        self.landed = LoadTable(trades.sparkSession, f"{path}/landed", LANDED_SCHEMA)
        self.changes = LoadTable(trades.sparkSession, f"{path}/changes", CHANGE_SCHEMA)
        self.blocks = LoadTable(trades.sparkSession, f"{path}/blocks", SET_SCHEMA)

    def _in_blocks(self, trades: DataFrame, blocks: DataFrame) -> DataFrame:
        return (trades.withColumn("id_block", block_of("trade_id"))
                .join(blocks.select("symbol", "id_block"), ["symbol", "id_block"], "left_semi").drop("id_block"))

    def _held(self, before_load: int | None = None, near_load: int | None = None,
              start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
        """Stored trades, as of the last load or the one before ``before_load``; of the blocks of ids
        that ``near_load`` brought and between two inclusive times, if given.

        Changes count if they moved a trade into these times or out of them."""
        base, changes, blocks = self.base.select("*", *precedence(0)), self.changes.read(), self.blocks.read()
        if before_load is not None:
            changes, blocks = (x.where(F.col("load") < before_load) for x in (changes, blocks))
        if near_load is not None:
            base, changes = (self._in_blocks(x, self.blocks.read(near_load)) for x in (base, changes))
        now, was = (B.between_inclusive(F.col(c), start_ms, end_ms) for c in ("ts_ms", "before.ts_ms"))
        newest = (changes.where(now | was).repartition(*TRADE_KEY).groupBy(*TRADE_KEY).agg(F.max(F.struct(*VERSION)).alias("v"))
                  .select(*TRADE_KEY, "v.*"))
        return in_set(base.where(now), blocks, "trade_id", "left_anti").unionByName(newest.where(now))

    def read(self, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
        """The stored trades, between two inclusive times if given."""
        return self._held(start_ms=start_ms, end_ms=end_ms).select(*TRADE_COLUMNS)

    def upsert(self, incoming: DataFrame, load: int) -> int:
        """Insert or replace ``incoming`` trades, which carry precedence columns, as load
        number ``load`` (from 1, rising). Returns the number of input rows. Trades without a
        symbol, id or time cannot be stored and are left out."""
        known = " and ".join(f"{c} is not null" for c in (*TRADE_KEY, "ts_ms"))
        # dealt out first: most trades come once, so combining copies before the shuffle would sort large inputs for nothing
        newest = (incoming.where(known).repartition(*TRADE_KEY).groupBy(*TRADE_KEY)
                  .agg(F.max(F.struct(*VERSION)).alias("v"), F.count("*").alias("n_copies"))
                  .select(*TRADE_KEY, "v.*", "n_copies"))
        self.landed.write(newest, load, "ts_ms")
        landed = self.landed.read(load)
        count, low, high = landed.agg(F.sum("n_copies"), F.min("trade_id"), F.max("trade_id")).first()
        if count is None:
            return 0
        wins = F.struct(*PRECEDENCE_FIELDS) > F.struct(*precedence(0))
        self.blocks.write(number_set(landed, "trade_id", wins), load)
        held = (self._held(load, near_load=load).where(F.col("trade_id").between(low, high))
                .join(landed.select(*TRADE_KEY), TRADE_KEY, "left_semi")
                .select(*TRADE_KEY, F.struct(*PRECEDENCE_FIELDS).alias("rank"), F.struct(*VALUES).alias("before")))
        won = landed.join(held, TRADE_KEY, "left").where(
            F.col("rank").isNull() | (F.struct(*PRECEDENCE_FIELDS) > F.col("rank")))
        self.changes.write(won.select(*TRADE_KEY, *VERSION, "before"), load, "ts_ms")
        return count

    def changed(self, load: int) -> DataFrame:
        """Trades that a load added or altered, with their values ``before`` (null if new)."""
        return self.changes.read(load).where(~F.struct(*VALUES).eqNullSafe(F.col("before")))

    def loads(self) -> DataFrame:
        """Per load, the rows read and the different trades among them."""
        return self.landed.read().groupBy("load").agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_trades"))


class BarTable:
    """One-minute price and CVD bars of a trade store, and the CVD carry of each symbol.

    Bars hold the CVD counted from the start of their minute, so that a late trade alters
    one bar only; reading adds up the minutes before, which shifts all later bars.
    """

    def __init__(self, store: TradeStore, path: str):
        spark = store.base.sparkSession
        self.store = store
        self.bars = LoadTable(spark, f"{path}/bars", BAR_SCHEMA)
        self.carries = LoadTable(spark, f"{path}/carry", CARRY_SCHEMA)
        self.touched = LoadTable(spark, f"{path}/touched", MINUTE_SCHEMA)
        self.minutes = LoadTable(spark, f"{path}/minutes", SET_SCHEMA)  # the touched ones as sets, to find their trades and bars

    def create(self) -> BarTable:
        """Build the bars of the store's base as load 0."""
        self.bars.write(B.minute_locals(self.store.base), 0, "symbol", "minute_ts")
        carry = self.bars.read(0).groupBy("symbol").agg(F.sum("l_close").alias("last_cvd"), F.max("last_ts_ms").alias("last_ts_ms"))
        self.carries.write(carry, 0, "symbol")
        return self

    def _update_carry(self, load: int, first: int, last: int) -> None:
        """Add what a load changed, between two minutes, to the carry before it.

        The last trade time can only fall if the load moved that very trade; then, and only
        then, the other bars of its symbol are searched for the latest one left.
        """
        was = self._newest(first, last, load, load).select("symbol", "minute_ts", F.col("l_close").alias("was"))
        held = self.carry(load).withColumnRenamed("last_ts_ms", "held_ts")
        delta = F.coalesce("l_close", F.lit(0.0)) - F.coalesce("was", F.lit(0.0))
        carry = (self.bars.read(load).join(was, ["symbol", "minute_ts"], "left").join(held, "symbol", "left")
                 .groupBy("symbol", "held_ts").agg(
                     (F.coalesce(F.first("last_cvd"), F.lit(0.0)) + F.sum(delta)).alias("last_cvd"), F.max("last_ts_ms").alias("new_ts"),
                     F.max(F.col("minute_ts") == bucket_start("held_ts", MINUTE_MS)).alias("rebuilt")))
        moved = carry.where(F.col("rebuilt") & (F.coalesce("new_ts", F.lit(-1 << 63)) < F.col("held_ts"))).select("symbol")
        latest = F.greatest("new_ts", "held_ts")
        if not moved.isEmpty():
            left = self._newest().join(moved, "symbol", "left_semi").groupBy("symbol").agg(F.max("last_ts_ms").alias("left_ts"))
            carry, latest = carry.join(left, "symbol", "left"), F.coalesce("left_ts", latest)
        self.carries.write(carry.select("symbol", "last_cvd", latest.alias("last_ts_ms")), load, "symbol")

    def _of_load(self, rows: DataFrame, load: int, time: str) -> DataFrame:
        """Trades or bars in the minutes that a load touched."""
        numbered = rows.withColumn("minute", F.floor(F.col(time) / MINUTE_MS))
        return in_set(numbered, self.minutes.read(load), "minute").drop("minute")

    def _newest(self, first: int | None = None, last: int | None = None, before_load: int | None = None,
                near_load: int | None = None) -> DataFrame:
        bars = self.bars.read().where(B.between_inclusive(F.col("minute_ts"), first, last))
        if near_load is not None:
            bars = self._of_load(bars, near_load, "minute_ts")
        if before_load is not None:
            bars = bars.where(F.col("load") < before_load)
        return self._last_written(bars)

    def _last_written(self, bars: DataFrame) -> DataFrame:
        values = [*BAR_VALUES, "last_ts_ms"]
        newest = bars.groupBy("symbol", "minute_ts").agg(F.max_by(F.struct(*values), "load").alias("v"))
        return newest.select("symbol", "minute_ts", "v.*").where("last_ts_ms is not null")

    def load(self, incoming: DataFrame, load: int) -> int:
        """Upsert trades and bring the bars of the touched minutes and the carry up to date.

        A minute left without trades loses its bar. Returns the number of input rows.
        """
        count = self.store.upsert(incoming, load)
        times = F.explode(F.array("ts_ms", "before.ts_ms"))
        self.touched.write(self.store.changed(load).select("symbol", times.alias("ts_ms")).where("ts_ms is not null")
                           .select("symbol", bucket_start("ts_ms", MINUTE_MS).alias("minute_ts")).distinct(), load, "symbol", "minute_ts")
        minutes = self.touched.read(load).drop("load")
        first, last = minutes.agg(F.min("minute_ts"), F.max("minute_ts")).first()
        if first is None:
            return count
        self.minutes.write(number_set(minutes.withColumn("minute", F.floor(F.col("minute_ts") / MINUTE_MS)), "minute"), load)
        trades = self._of_load(self.store.read(first, last + MINUTE_MS - 1), load, "ts_ms")
        self.bars.write(minutes.join(B.minute_locals(trades), ["symbol", "minute_ts"], "left"), load, "symbol", "minute_ts")
        self._update_carry(load, first, last)
        return count

    def first_touched(self, load: int) -> DataFrame:
        """The first minute that a load touched, per symbol."""
        return self.bars.read(load).groupBy("symbol").agg(F.min("minute_ts").alias("first_ts"))

    def read(self, symbols: DataFrame | None = None) -> DataFrame:
        """Price bars with absolute CVD (``cvd_*``), of all or the given symbols."""
        bars = self.bars.read()
        if symbols is not None:
            bars = bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
        # the CVD adds up per symbol, so bars are shuffled by symbol once, and not by minute before
        return B.with_absolute_cvd(self._last_written(bars.repartition("symbol"))).select("symbol", "minute_ts", *CHART_VALUES)

    def read_since(self, starts: DataFrame) -> DataFrame:
        """The bars of the symbols in ``starts`` from their ``start_ts`` on. Their CVD is counted
        back from the carry, so earlier bars are not read."""
        first = starts.agg(F.min("start_ts")).first()[0]
        from_here = Window.partitionBy("symbol").orderBy("minute_ts").rowsBetween(0, Window.unboundedFollowing)
        bars = (self._newest(first).join(starts.select("symbol", "start_ts"), "symbol").where(F.col("minute_ts") >= F.col("start_ts"))
                .join(self.carry().select("symbol", "last_cvd"), "symbol")
                .withColumn("offset", F.col("last_cvd") - F.sum("l_close").over(from_here)))
        return B.absolute_cvd(bars).select("symbol", "minute_ts", *CHART_VALUES)

    def carry(self, before_load: int | None = None) -> DataFrame:
        """Each symbol's total delta and last trade time, as of the last load or the one before ``before_load``."""
        carries = self.carries.read()
        if before_load is not None:
            carries = carries.where(F.col("load") < before_load)
        return carries.groupBy("symbol").agg(
            F.max_by(F.struct("last_cvd", "last_ts_ms"), "load").alias("c")).select("symbol", "c.*")
