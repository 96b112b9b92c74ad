"""Volume profiles of charts that follow each load of a trade store.

A profile is a sum that can be taken back: a corrected trade subtracts its old form from the
bucket where it was and adds the new one. Buckets count their trades, too, so one that loses
all of them is known to be empty whatever rounding left in its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.exprs import MINUTE_MS, bucket_start, price_bucket_index
from tickloom.operators.store import LoadTable, TradeStore

ALWAYS = -(1 << 63)  # start of charts that have no trades yet
KEY = ["symbol", "from_ms", "bucket"]
PROFILE_SCHEMA = "symbol string, from_ms bigint, bucket bigint, volume double, n_trades bigint, load int"


def chart_starts(trades: DataFrame, charts: DataFrame) -> DataFrame:
    """``sub_id, symbol, from_ms`` of charts (``sub_id, symbol, interval_ms, n``): the start of the
    earliest of the last ``n`` buckets at the chart's interval that hold trades."""
    minutes = trades.select("symbol", bucket_start("ts_ms", MINUTE_MS).alias("minute_ts")).distinct()
    buckets = (minutes.join(charts.select("symbol", "interval_ms").distinct(), "symbol")
               .select("symbol", "interval_ms", bucket_start("minute_ts", F.col("interval_ms")).alias("start")).distinct())
    newest = Window.partitionBy("symbol", "interval_ms").orderBy(F.desc("start"))
    ranked = buckets.withColumn("rank", F.row_number().over(newest))
    first = (charts.join(ranked, ["symbol", "interval_ms"]).where("rank <= n").groupBy("sub_id").agg(F.min("start").alias("from_ms")))
    return charts.select("sub_id", "symbol").join(first, "sub_id", "left").fillna(ALWAYS, ["from_ms"])


class ProfileTable:
    """Profiles of all charts over a trade store, as one partition of changed buckets for each load.

    Charts that start alike share a profile. Each trade is added up once, under the latest start
    before it, and only these sums are spread over the charts that start earlier.
    """

    def __init__(self, store: TradeStore, charts: DataFrame, path: str, bucket_size: float):
        self.store, self.charts, self.size = store, charts, float(bucket_size)
        self.buckets = LoadTable(charts.sparkSession, path, PROFILE_SCHEMA)

    def _sums(self, trades: DataFrame) -> DataFrame:
        """Volume and number of trades per profile and bucket; ``sign`` is -1 for trades to take back."""
        starts = self.charts.select("symbol", "from_ms").distinct()
        latest = F.array_max(F.filter("starts", lambda s: s <= F.col("ts_ms"))).alias("latest")
        summed = (trades.join(starts.groupBy("symbol").agg(F.collect_list("from_ms").alias("starts")), "symbol")
                  .select("symbol", latest, price_bucket_index("price", self.size).alias("bucket"), "qty", "sign")
                  .where("latest is not null").groupBy("symbol", "latest", "bucket")
                  .agg(F.sum(F.col("qty") * F.col("sign")).alias("volume"), F.sum("sign").alias("n_trades")))
        return (summed.join(starts, "symbol").where("from_ms <= latest").groupBy(KEY)
                .agg(F.sum("volume").alias("volume"), F.sum("n_trades").alias("n_trades")))

    def create(self) -> ProfileTable:
        """Profiles of the trades that the store began with, as load 0."""
        self.buckets.write(self._sums(self.store.base.withColumn("sign", F.lit(1))), 0, *KEY)
        return self

    def _held(self, before_load: int | None = None) -> DataFrame:
        rows = self.buckets.read()
        if before_load is not None:
            rows = rows.where(F.col("load") < before_load)
        return rows.groupBy(KEY).agg(F.max_by(F.struct("volume", "n_trades"), "load").alias("v")).select(*KEY, "v.*")

    def update(self, load: int) -> None:
        """Bring the buckets that a load of the store touched up to date."""
        changed = self.store.changed(load)
        now = changed.select("symbol", "ts_ms", "price", "qty", F.lit(1).alias("sign"))
        gone = changed.where("before is not null").select("symbol", "before.ts_ms", "before.price", "before.qty", F.lit(-1).alias("sign"))
        change = self._sums(now.unionByName(gone)).where("volume <> 0 or n_trades <> 0")
        held = self._held(load).withColumnsRenamed({"volume": "held_volume", "n_trades": "held_trades"})
        count = F.coalesce("held_trades", F.lit(0)) + F.col("n_trades")
        volume = F.when(count > 0, F.coalesce("held_volume", F.lit(0.0)) + F.col("volume")).otherwise(0.0)
        self.buckets.write(change.join(held, KEY, "left").select(*KEY, volume.alias("volume"), count.alias("n_trades")), load, *KEY)

    def _by_chart(self, rows: DataFrame) -> DataFrame:
        return self.charts.join(rows, ["symbol", "from_ms"]).withColumn("price", F.col("bucket").cast("double") * self.size)

    def updates(self, load: int) -> DataFrame:
        """What to tell each subscriber after a load: ``sub_id, price, volume`` of changed buckets. A
        null volume says that the bucket is empty now."""
        return self._by_chart(self.buckets.read(load)).select(
            "sub_id", "price", F.when(F.col("n_trades") > 0, F.col("volume")).alias("volume"))

    def read(self) -> DataFrame:
        """Each chart's profile: ``sub_id, price, volume`` of all buckets that hold trades."""
        return self._by_chart(self._held()).where("n_trades > 0").select("sub_id", "price", "volume")
