"""Loading jobs: landed archives, REST pages and messages into stored trades and klines.

Jobs that write (upserts, backfill, repair, kline files) work in a fresh folder
under ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.exprs import norm_symbol
from tickloom.operators import bars as B
from tickloom.operators import store as S
from tickloom.operators.carry import carry_history, numbered
from tickloom.operators.ranges import merged_ranges, range_semi_join
from tickloom.session import apply_job_conf, new_work_dir
from tickloom.sources import landed as L
from tickloom.sources.tables import (
    KLINE_COLUMNS,
    KLINE_FIELDS,
    KLINE_SCHEMA,
    TRADE_COLUMNS,
    read_klines,
    read_table,
    read_trades,
)

DEFAULT_HISTORY_START_MS = 1738368000000

# Source tiers for keep-last merges: a later source replaces an earlier one.
TIER_STORED, TIER_ARCHIVE, TIER_PAGE, TIER_MESSAGE, TIER_FILE = 0, 1, 2, 3, 4


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, data_dir, name)


def read_trade_archives(spark: SparkSession, data_dir: str, start_ms: int | None = None,
                        end_ms: int | None = None) -> DataFrame:
    """Typed trades from landed daily trade archives (usable archives only). Archives that
    lack a required column or any line are set aside with the reason."""
    lines = _lines(spark, data_dir, "trade_archive")
    quarantine_archives(lines, os.path.join(new_work_dir(spark, "read-trades"), "quarantine"))
    t = L.archive_trades(lines, start_ms, end_ms)
    return t.select("archive", "symbol", "trade_id", "price", "qty", "ts_ms", "is_buyer_maker")


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-archive header validation: missing required columns, status and trade count.
    Archives whose status is not ok are set aside."""
    lines = _lines(spark, data_dir, "trade_archive")
    quarantine_archives(lines, os.path.join(new_work_dir(spark, "normalize-trades"), "quarantine"))
    return L.archive_report(lines)


def read_trade_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades exploded from landed REST pages."""
    t = L.page_trades(_lines(spark, data_dir, "trade_pages"))
    return t.select("page_id", "symbol", "trade_id", "price", "qty", "ts_ms", "is_buyer_maker")


def read_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades parsed from live stream messages (batch read of the landed messages)."""
    return L.message_trades(_lines(spark, data_dir, "market_messages")).select(
        "msg_id", "received_at", "symbol", "trade_id", "price", "qty", "ts_ms", "is_buyer_maker")


def normalize_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed one-minute kline rows from landed kline archive lines."""
    return L.kline_rows(_lines(spark, data_dir, "kline_archive")).select(
        "archive", "symbol", *KLINE_FIELDS)


def read_kline_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kline archive: symbol, month, usability status and kline row count."""
    return L.kline_archive_report(_lines(spark, data_dir, "kline_archive"))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and time span per load (archive name or page id) of landed trades."""
    arch = L.archive_trades(_lines(spark, data_dir, "trade_archive")).select(
        F.col("archive").alias("load"), "symbol", "ts_ms")
    pages = L.page_trades(_lines(spark, data_dir, "trade_pages")).select(
        F.col("page_id").cast("string").alias("load"), "symbol", "ts_ms")
    return (arch.unionByName(pages).groupBy("load", "symbol")
            .agg(F.count(F.lit(1)).alias("n_trades"), F.min("ts_ms").alias("min_ts_ms"),
                 F.max("ts_ms").alias("max_ts_ms")))


def gap_ranges(stored: DataFrame, live: DataFrame, start_ms: int) -> DataFrame:
    """Per symbol with live trades: ``[max(start, last stored + 1), first live - 1]`` if non-empty."""
    first_live = live.groupBy("symbol").agg(F.min("ts_ms").alias("first_live"))
    last_stored = stored.groupBy("symbol").agg(F.max("ts_ms").alias("last_stored"))
    start = F.lit(int(start_ms))
    frm = F.when(F.col("last_stored").isNull(), start).otherwise(
        F.greatest(start, F.col("last_stored") + 1))
    return (first_live.join(last_stored, "symbol", "left")
            .select("symbol", frm.alias("from_ms"), (F.col("first_live") - 1).alias("to_ms"))
            .where(F.col("from_ms") <= F.col("to_ms")))


def missing_ranges(spark: SparkSession, data_dir: str,
                   start_ms: int = DEFAULT_HISTORY_START_MS) -> DataFrame:
    """Per symbol, the range still to load between stored history and the first live trade."""
    live = L.message_trades(_lines(spark, data_dir, "market_messages"))
    return gap_ranges(read_trades(spark, data_dir), live, start_ms)


def merge_klines(history: DataFrame, parsed: DataFrame) -> DataFrame:
    """Keep-last union of kline history and parsed archive rows by (symbol, open_time).

    Archive rows replace history rows; between archives the name sorting last
    wins, and within one archive the later line.
    """
    hist = history.select(*KLINE_COLUMNS).withColumn(
        "_prec", F.struct(F.lit(0).alias("tier"), F.lit("").alias("name"), F.lit(0).alias("line")))
    new = parsed.select(*KLINE_COLUMNS, F.struct(F.lit(1).alias("tier"), F.col("archive").alias("name"),
                                                 F.col("line_no").alias("line")).alias("_prec"))
    return S.keep_last(hist.unionByName(new), ["symbol", "open_time"], F.col("_prec")).drop("_prec")


def merge_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kline history merged with newly parsed archive rows, newest winning, ascending."""
    parsed = L.kline_rows(_lines(spark, data_dir, "kline_archive"))
    return merge_klines(read_klines(spark, data_dir), parsed).orderBy("symbol", "open_time")


def write_kline_csv(klines: DataFrame, path: str) -> None:
    """One header-bearing CSV per symbol (``symbol=<S>/``), rows sorted by open_time.

    Repartitioning by symbol puts a symbol's rows in one task, so each symbol
    gets one file; a symbol-year of one-minute klines is 525,600 rows.
    """
    (klines.select(*KLINE_COLUMNS).repartition("symbol")
     .sortWithinPartitions("symbol", "open_time")
     .write.mode("overwrite").partitionBy("symbol").option("header", True).csv(path))


def read_kline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read kline CSV files back with the fixed kline schema (no inference)."""
    return (spark.read.schema(KLINE_SCHEMA).option("header", True).csv(path)
            .select(*KLINE_COLUMNS))


def kline_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write klines as one CSV per symbol and return them read back with the fixed schema."""
    apply_job_conf(spark)
    path = os.path.join(new_work_dir(spark, "kline-csv"), "klines")
    write_kline_csv(read_klines(spark, data_dir), path)
    return read_kline_csv(spark, path)


def kline_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge usable kline archives into the per-symbol CSV history and read it back.

    Corrupt and empty archives contribute no rows (their lines are not klines); a report
    written beside the history names them. Re-running on the written output with the same
    archives leaves it unchanged.
    """
    apply_job_conf(spark)
    lines = read_table(spark, data_dir, "kline_archive")
    work = new_work_dir(spark, "kline-history")
    L.kline_archive_report(lines).write.parquet(f"{work}/report")
    parsed = L.kline_rows(lines).join(spark.read.parquet(f"{work}/report").where("status = 'ok'"), "archive", "left_semi")
    path = f"{work}/klines"
    merged = S.materialize(merge_klines(read_klines(spark, data_dir), parsed))
    write_kline_csv(merged, path)
    return read_kline_csv(spark, path)


def merge_kline_files(history: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Kline history with the klines of landed ZIP files, the file that landed last winning.

    Writes one CSV per symbol to ``klines`` in ``folder`` and each file's status and number of
    rows to ``report``. Returns the merged history read back.
    """
    parsed = L.file_klines(files)
    parsed = parsed.withColumn("archive", F.lpad(F.col("file_id").cast("string"), 20, "0"))
    counts = parsed.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    (files.select("file_id", "name").join(counts, "file_id", "left").fillna(0, ["n_rows"])
     .withColumn("status", F.when(F.col("n_rows") > 0, "ok").otherwise("unusable")).write.parquet(f"{folder}/report"))
    write_kline_csv(merge_klines(history, parsed.where("open_time is not null")), f"{folder}/klines")
    return read_kline_csv(history.sparkSession, f"{folder}/klines")


def load_kline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed monthly ZIP files of klines into the per-symbol kline history."""
    apply_job_conf(spark)
    return merge_kline_files(read_klines(spark, data_dir), read_table(spark, data_dir, "kline_files"), new_work_dir(spark, "kline-files"))


def noted(small: DataFrame, label: str) -> DataFrame:
    """A small table, written and read back: its size is known then, so Spark can send it to all
    tasks where a join would otherwise shuffle the large side, too."""
    path = os.path.join(new_work_dir(small.sparkSession, label), "table")
    small.write.parquet(path)
    return small.sparkSession.read.parquet(path)


def archive_incoming(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Archive trades with their precedence: the archive name sorting last wins,
    then the later line."""
    t = L.archive_trades(lines, heads=noted(L.archive_headers(lines), "headers") if heads is None else heads)
    return t.select(*TRADE_COLUMNS, *S.precedence(TIER_ARCHIVE, F.col("archive"), F.col("line_no")))


def page_incoming(pages: DataFrame) -> DataFrame:
    """Page trades with their precedence (above archives; later page wins)."""
    t = L.page_trades(pages)
    return t.select(*TRADE_COLUMNS, *S.precedence(TIER_PAGE, None, F.col("page_no"), F.col("page_id")))


def _store_from(spark: SparkSession, data_dir: str, label: str) -> S.TradeStore:
    return S.TradeStore(read_trades(spark, data_dir), os.path.join(new_work_dir(spark, label), "trades"))


def bars_from(spark: SparkSession, data_dir: str, label: str) -> S.BarTable:
    """The stored trades with their bars and CVD carry, in a new work folder."""
    store = _store_from(spark, data_dir, label)
    return S.BarTable(store, os.path.join(new_work_dir(spark, label), "bars")).create()


def quarantine_archives(lines: DataFrame, path: str) -> DataFrame:
    """Set the lines of trade archives that are empty or lack a required column aside, with the reason.
    Returns the headers of all archives."""
    heads = noted(L.archive_headers(lines), "headers")
    bad = heads.where("status <> 'ok'").select("archive", "status", "missing_columns")
    lines.join(bad, "archive").write.mode("overwrite").parquet(path)
    return heads


def upsert_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert or replace all landed archive trades in the stored trades.

    Only the changes are written; :meth:`TradeStore.loads` reports the number of input rows.
    """
    apply_job_conf(spark)
    store = _store_from(spark, data_dir, "upsert-trades")
    store.upsert(archive_incoming(read_table(spark, data_dir, "trade_archive")), load=1)
    return store.read()


def upsert_bar_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert or replace one-minute bars by (symbol, minute_ts); incoming bars win whole."""
    return (stored.join(incoming.select("symbol", "minute_ts"), ["symbol", "minute_ts"], "left_anti")
            .unionByName(incoming.select(*stored.columns)))


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candles built from landed archive trades into candles of stored trades,
    write the keyed bar table and return it read back. A trade that several archives
    deliver counts once, as the last archive has it."""
    apply_job_conf(spark)
    stored = B.candles(read_trades(spark, data_dir))
    landed = S.keep_last(L.archive_trades(read_table(spark, data_dir, "trade_archive")), S.TRADE_KEY,
                         F.struct("archive", "line_no"))
    merged = upsert_bar_rows(stored, B.candles(landed))
    path = os.path.join(new_work_dir(spark, "bars"), "candles_1m")
    (merged.withColumn("bar_month", F.date_format(F.timestamp_millis("minute_ts"), "yyyy-MM"))
     .sortWithinPartitions("bar_month", "symbol", "minute_ts")
     .write.mode("overwrite").partitionBy("bar_month").parquet(path))
    return spark.read.parquet(path).select("symbol", "minute_ts", *B.PRICE_AGGS)


def rebuild_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair price and CVD bars after landed archive trades arrive late or corrected.

    Only touched minutes are rescanned, later CVD bars shift, and the CVD carry follows.
    The result equals a full rebuild from the merged trades.
    """
    apply_job_conf(spark)
    bars = bars_from(spark, data_dir, "rebuild")
    bars.load(archive_incoming(read_table(spark, data_dir, "trade_archive")), load=1)
    return bars.read()


def load_files(bars: S.BarTable, files: DataFrame, load: int, report_path: str) -> None:
    """Load landed ZIP files of trades, and write a report with each file's status and lines.

    The file that landed last wins, and within a file the last line.
    """
    lines = L.zipped_lines(files)
    trades = L.file_trades(files, lines)
    bars.load(trades.where("whole").select(*TRADE_COLUMNS, *S.precedence(TIER_FILE, None, F.col("file_id"), F.col("line_no"))), load)
    L.file_report(files, lines, trades).write.mode("overwrite").parquet(report_path)


def load_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed ZIP files of trades, corrections included, into the stored trades and bars.

    Returns the stored trades afterwards."""
    apply_job_conf(spark)
    bars = bars_from(spark, data_dir, "trade-files")
    load_files(bars, read_table(spark, data_dir, "trade_files"), 1, os.path.join(new_work_dir(spark, "trade-files"), "report"))
    return bars.store.read()


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days missing inside each symbol's stored history, with the number of different
    landed trades that could fill each; 0 means that the day must still be fetched."""
    apply_job_conf(spark)
    day = F.to_date(F.timestamp_millis("ts_ms")).alias("day")
    held = read_trades(spark, data_dir).select("symbol", day).distinct()
    following = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    gaps = (held.withColumn("next", following).where(F.date_diff("next", "day") > 1)
            .select("symbol", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day")))
    files = read_table(spark, data_dir, "trade_files")
    landed = [L.archive_trades(read_table(spark, data_dir, "trade_archive")), L.page_trades(read_table(spark, data_dir, "trade_pages")),
              L.file_trades(files, L.zipped_lines(files)).where("whole")]
    landed = reduce(DataFrame.unionByName, (x.select("symbol", "trade_id", day) for x in landed))
    counts = (landed.join(gaps, ["symbol", "day"], "left_semi").groupBy("symbol", "day")
              .agg(F.count_distinct("trade_id").alias("n_landed")))
    return gaps.join(counts, ["symbol", "day"], "left").fillna(0, ["n_landed"])


def backfill_requests(requests: DataFrame) -> DataFrame:
    """Valid backfill requests: non-empty symbol, a start, and no end or end >= start."""
    sym = norm_symbol("symbol")
    return (requests.where(F.col("kind") == "backfill")
            .select("request_id", sym.alias("symbol"), "start_ms", "end_ms")
            .where((F.col("symbol") != "") & F.col("start_ms").isNotNull()
                   & (F.col("end_ms").isNull() | (F.col("end_ms") >= F.col("start_ms")))))


def landed_in_requests(landed: DataFrame, requests: DataFrame) -> DataFrame:
    """Landed trades inside at least one request range; an open end is bounded by the
    latest landed trade of the symbol so that range bins stay finite."""
    latest = landed.groupBy("symbol").agg(F.max("ts_ms").alias("_latest"))
    ranges = (requests.join(latest, "symbol")
              .select("symbol", F.col("start_ms").alias("lo"),
                      F.coalesce(F.col("end_ms"), F.col("_latest")).alias("hi")))
    ranges = noted(merged_ranges(ranges, ["symbol"], "lo", "hi"), "ranges")
    return range_semi_join(landed, ranges, ["symbol"], "ts_ms", "lo", "hi")


def backfill_into(bars: S.BarTable, archive_lines: DataFrame, pages: DataFrame, requests: DataFrame, load: int,
                  heads: DataFrame | None = None) -> int:
    """Load requested history from archives and pages, and bring bars and CVD carry up to date.

    A page copy replaces an archive copy, which replaces a stored row. Returns the number
    of landed trades in the requested ranges.
    """
    landed = archive_incoming(archive_lines, heads).unionByName(page_incoming(pages))
    return bars.load(landed_in_requests(landed, backfill_requests(requests)), load)


def backfill_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill requested ranges from landed archives and pages, then repair bars.

    Returns the stored trade table afterwards; running it twice gives the same table.
    Archives that cannot be used are set aside.
    """
    apply_job_conf(spark)
    bars = bars_from(spark, data_dir, "backfill")
    lines = read_table(spark, data_dir, "trade_archive")
    heads = quarantine_archives(lines, os.path.join(new_work_dir(spark, "backfill"), "quarantine"))
    backfill_into(bars, lines, read_table(spark, data_dir, "trade_pages"), read_table(spark, data_dir, "range_requests"), load=1, heads=heads)
    return bars.store.read()


def loads_of_trades(archive_lines: DataFrame, pages: DataFrame, messages: DataFrame, files: DataFrame, batch_rows: int) -> DataFrame:
    """All landed trades with the load that brought them, as :func:`carry_history` reads them.

    A symbol's loads are its archives by name, its pages in order, groups of ``batch_rows``
    of its live messages, and its ZIP files as they landed.
    """
    def load(rows: DataFrame, kind: str, name: Column, line: str, tier: int, *order: Column) -> DataFrame:
        place = F.struct(*S.precedence(tier, *order))
        return rows.select("symbol", "trade_id", "qty", "ts_ms", "is_buyer_maker", F.lit(kind).alias("kind"),
                           name.cast("string").alias("load"), place.alias("place"), F.col(line).cast("long").alias("line"))

    live = numbered(L.message_trades(messages), "symbol", "msg_id").withColumn("batch", F.floor(F.col("number") / batch_rows))
    first = F.min("msg_id").over(Window.partitionBy("symbol", "batch"))
    zipped = L.file_trades(files, L.zipped_lines(files)).where("whole")
    return reduce(DataFrame.unionByName, [
        load(L.archive_trades(archive_lines), "archive", F.col("archive"), "line_no", TIER_ARCHIVE, F.col("archive")),
        load(L.page_trades(pages), "page", F.col("page_id"), "item_no", TIER_PAGE, None, F.col("page_no"), F.col("page_id")),
        load(live.withColumn("first", first), "live", F.col("first"), "msg_id", TIER_MESSAGE, None, F.col("batch")),
        load(zipped, "file", F.col("file_id"), "line_no", TIER_FILE, None, F.col("file_id"))])


def cvd_carry_history(spark: SparkSession, data_dir: str, batch_rows: int = 1000) -> DataFrame:
    """Audit trail of each symbol's CVD carry over every archive, page, live batch and ZIP file.

    Writes the history and, from its last rows, the carry of each symbol; returns the history.
    """
    apply_job_conf(spark)
    tables = (read_table(spark, data_dir, t) for t in ("trade_archive", "trade_pages", "market_messages", "trade_files"))
    return write_carry_history(read_trades(spark, data_dir), loads_of_trades(*tables, batch_rows), new_work_dir(spark, "carry-history"))


def write_carry_history(stored: DataFrame, loaded: DataFrame, folder: str) -> DataFrame:
    """Write ``history`` and ``carry`` (``symbol, last_cvd, last_ts_ms``, symbols without loads
    included) to ``folder``, and return the history read back."""
    spark = stored.sparkSession
    carry_history(stored, loaded).write.parquet(f"{folder}/history")
    history = spark.read.parquet(f"{folder}/history")
    last = history.groupBy("symbol").agg(F.max_by(F.struct("cvd_after", "last_ts_after"), "seq").alias("last"))
    untouched = B.cvd_state(stored.join(last, "symbol", "left_anti"))
    last.select("symbol", "last.*").toDF(*untouched.columns).unionByName(untouched).write.parquet(f"{folder}/carry")
    return history
