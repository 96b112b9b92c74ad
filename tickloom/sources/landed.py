"""Readers for landed raw inputs: trade archive lines, REST pages, live messages, kline lines.

Archives arrive as one row per text line ``(archive, line_no, line)``; the symbol
and date come only from the archive name. Everything here is built-in column
expressions (split, from_json, explode), so parsing runs inside code generation
and parallelizes over lines, not over archives.
"""

from __future__ import annotations

import binascii
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.exprs import flag_true, norm_symbol
from tickloom.sources.tables import KLINE_FIELDS, KLINE_LONGS

# Trade archive header names: alternative spelling -> canonical name.
TRADE_HEADER_ALIASES = {
    "aggTradeId": "agg_trade_id",
    "qty": "quantity",
    "timestamp": "transact_time",
    "isBuyerMaker": "is_buyer_maker",
}
# The five columns a trade archive must carry, in report order.
REQUIRED_TRADE_COLUMNS = ["agg_trade_id", "price", "quantity", "transact_time", "is_buyer_maker"]

TRADE_ARCHIVE_NAME = r"^(.*)-aggTrades-([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$"
KLINE_ARCHIVE_NAME = r"^(.*)-1m-([0-9]{4}-[0-9]{2})\.zip$"

# REST page field names, first present wins.
PAGE_FIELDS = {
    "trade_id": ["a", "aggTradeId", "id"],
    "price": ["p", "price"],
    "qty": ["q", "qty"],
    "ts_ms": ["T", "timestamp"],
    "is_buyer_maker": ["m", "isBuyerMaker"],
}

LINES_AT_ONCE = 50_000  # lines of a ZIP file handed on together

INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"


def _alias_name(c: Column) -> Column:
    expr = F.trim(c)
    out = expr
    for alt, canon in TRADE_HEADER_ALIASES.items():
        out = F.when(expr == alt, F.lit(canon)).otherwise(out)
    return out


def archive_headers(lines: DataFrame) -> DataFrame:
    """One row per trade archive: symbol, date, canonical header names and status.

    ``missing_columns`` lists required columns absent from the header;
    ``status`` is ``empty`` (no non-empty line), ``missing_column`` or ``ok``.
    """
    name = F.col("archive")
    per_archive = lines.groupBy("archive").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"),
        F.max(F.length(F.trim("line")) > 0).alias("has_text"),
        F.count(F.when(F.col("line_no") > 0, True)).alias("n_lines"),
    )
    names = F.transform(F.split(F.coalesce(F.col("header"), F.lit("")), ","), _alias_name)
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED_TRADE_COLUMNS]),
                       lambda c: ~F.array_contains(F.col("names"), c))
    out = (per_archive
           .select("archive", "has_text", "n_lines", names.alias("names"),
                   F.regexp_extract(name, TRADE_ARCHIVE_NAME, 1).alias("symbol"),
                   F.to_date(F.regexp_extract(name, TRADE_ARCHIVE_NAME, 2)).alias("trade_date"))
           .withColumn("missing_columns", missing))
    status = (F.when(~F.coalesce(F.col("has_text"), F.lit(False)), F.lit("empty"))
              .when(F.size("missing_columns") > 0, F.lit("missing_column"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status)


def archive_report(lines: DataFrame) -> DataFrame:
    """Per-archive validation report; archives whose status is not ok are quarantined."""
    h = archive_headers(lines)
    return h.select("archive", "symbol", "trade_date", "missing_columns", "status",
                    F.when(F.col("status") == "ok", F.col("n_lines")).otherwise(F.lit(0))
                    .cast("bigint").alias("n_trades"))


def archive_trades(lines: DataFrame, start_ms: int | None = None,
                   end_ms: int | None = None, heads: DataFrame | None = None) -> DataFrame:
    """Typed trades from usable trade archives, one row per data line.

    Fields are located through the archive's own header, so column order and
    alias spelling may differ between archives. The flag is true only for
    ``true`` (any case) or ``1``. Optional inclusive bounds filter ``ts_ms``.
    Blank lines are skipped; fields that a line breaks off before are null, and
    ``whole`` tells lines with all five values. ``heads`` are the archives' headers, if known.
    """
    heads = (archive_headers(lines) if heads is None else heads).where(F.col("status") == "ok")
    pos = {c: F.array_position(F.col("names"), c).cast("int") for c in REQUIRED_TRADE_COLUMNS}
    heads = heads.select("archive", "symbol", *[p.alias(f"_p_{c}") for c, p in pos.items()])
    data = lines.where((F.col("line_no") > 0) & (F.trim("line") != "")).select("archive", "line_no",
                                                    F.split("line", ",").alias("f"))
    joined = data.join(heads, "archive")

    def field(c: str) -> Column:
        return F.trim(F.try_element_at(F.col("f"), F.col(f"_p_{c}")))

    out = joined.select(
        "archive", "line_no", "symbol",
        field("agg_trade_id").try_cast("bigint").alias("trade_id"),
        field("price").try_cast("double").alias("price"),
        field("quantity").try_cast("double").alias("qty"),
        field("transact_time").try_cast("bigint").alias("ts_ms"),
        flag_true(field("is_buyer_maker")).alias("is_buyer_maker"),
        (field("is_buyer_maker") != "").alias("has_flag"),
    )
    whole = F.col("has_flag")
    for c in ("trade_id", "price", "qty", "ts_ms"):
        whole = whole & F.col(c).isNotNull()
    out = out.withColumn("whole", F.coalesce(whole, F.lit(False))).drop("has_flag")
    if start_ms is not None:
        out = out.where(F.col("ts_ms") >= int(start_ms))
    if end_ms is not None:
        out = out.where(F.col("ts_ms") <= int(end_ms))
    return out


# What damaged files raise: not base64, no ZIP, broken, encrypted or compressed in an unknown way.
DAMAGE = (ValueError, zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, RuntimeError, NotImplementedError)


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of one member of each file, in pieces: the named one, or the first where no name
    is given. Files that are damaged or lack the member give no line."""
    for batch in batches:
        for file_id, content, wanted in zip(batch.column("file_id").to_pylist(), batch.column("content"), batch.column("member").to_pylist()):
            try:
                archive = zipfile.ZipFile(io.BytesIO(binascii.a2b_base64(content.as_py() or "")))
                names = archive.namelist()
                member = wanted or next(iter(names), None)
                if member not in names:
                    continue
                with archive.open(member) as raw:  # the checksum comes last: read once before any line counts
                    while raw.read(1 << 20):
                        pass
            except DAMAGE:
                continue
            with archive.open(member) as raw:
                lines = enumerate(io.TextIOWrapper(raw, encoding="utf-8", errors="replace"))
                while piece := list(islice(lines, LINES_AT_ONCE)):
                    yield pa.RecordBatch.from_pydict({
                        "file_id": pa.array([file_id] * len(piece), pa.int64()), "line_no": pa.array([n for n, _ in piece], pa.int32()),
                        "line": pa.array([x.rstrip("\r\n") for _, x in piece], pa.string())})


def zipped_lines(files: DataFrame, member: Column | None = None) -> DataFrame:
    """``archive, line_no, line`` of landed ZIP files (``file_id``, base64 ``content``), where
    ``archive`` is the file's id. Files are spread over tasks and unpacked there. ``member``
    names the member to read; without it the first one counts."""
    member = F.lit(None).cast("string") if member is None else member
    lines = (files.select("file_id", "content", member.alias("member")).repartition("file_id")
             .mapInArrow(_unzip, "file_id long, line_no int, line string"))
    return lines.select(F.col("file_id").cast("string").alias("archive"), "line_no", "line")


def file_trades(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed trades of landed ZIP files; the symbol comes from the file's name."""
    names = files.select("file_id", F.upper(F.substring_index("name", "-aggTrades-", 1)).alias("symbol"))
    trades = archive_trades(lines).drop("symbol").withColumn("file_id", F.col("archive").cast("bigint")).drop("archive")
    return trades.join(names, "file_id")


def file_report(files: DataFrame, lines: DataFrame, trades: DataFrame) -> DataFrame:
    """Per landed ZIP file: status (``unreadable`` without any line), trades read and lines skipped."""
    heads = archive_headers(lines).select(F.col("archive").cast("bigint").alias("file_id"), "status", "missing_columns")
    counts = trades.groupBy("file_id").agg(F.count_if("whole").alias("n_trades"), F.count_if(~F.col("whole")).alias("n_skipped"))
    return (files.select("file_id", "name").join(heads, "file_id", "left").join(counts, "file_id", "left")
            .fillna("unreadable", ["status"]).fillna(0, ["n_trades", "n_skipped"]))


def page_trades(pages: DataFrame) -> DataFrame:
    """Explode REST pages (JSON arrays) into typed trades carrying page id and symbol.

    Each element is read as a string map, so numbers sent as text or as JSON
    numbers both parse, and short and long field names are both accepted; the
    first present name wins (0 and false count as present).
    """
    elems = pages.select(
        "page_id", "page_no", norm_symbol("symbol").alias("symbol"),
        F.posexplode(F.from_json("body", "array<map<string,string>>")).alias("item_no", "m"))

    def pick(names: list[str]) -> Column:
        return F.coalesce(*[F.col("m").getItem(n) for n in names])

    return elems.select(
        "page_id", "page_no", "item_no", "symbol",
        pick(PAGE_FIELDS["trade_id"]).try_cast("bigint").alias("trade_id"),
        pick(PAGE_FIELDS["price"]).try_cast("double").alias("price"),
        pick(PAGE_FIELDS["qty"]).try_cast("double").alias("qty"),
        pick(PAGE_FIELDS["ts_ms"]).try_cast("bigint").alias("ts_ms"),
        flag_true(pick(PAGE_FIELDS["is_buyer_maker"])).alias("is_buyer_maker"),
    )


def message_trades(messages: DataFrame) -> DataFrame:
    """Parse live stream messages into trades; works on batch and streaming frames.

    A message may be bare or wrapped as ``{"stream": .., "data": {..}}``. Only
    ``e == "aggTrade"`` is a trade; replies, other events and error texts give
    no row. A missing ``s`` falls back to the feed name before ``@``. Messages
    are read as string maps because ``e`` and ``E`` differ only by case.
    """
    # exploded, as conditions on the fields would otherwise read the text again, once for each field
    top = F.explode(F.array(F.from_json("body", "map<string,string>")))
    parsed = messages.select("msg_id", "received_at", "feed", top.alias("top"))
    inner = F.from_json(F.col("top").getItem("data"), "map<string,string>")
    d = F.when(F.col("top").getItem("data").isNotNull(), inner).otherwise(F.col("top"))
    body = parsed.select("msg_id", "received_at", "feed", F.explode(F.array(d)).alias("d"))
    feed_symbol = F.upper(F.substring_index(F.col("feed"), "@", 1))
    return (body.where(F.col("d").getItem("e") == "aggTrade")
            .select(
                "msg_id", "received_at",
                F.coalesce(F.col("d").getItem("s"), feed_symbol).alias("symbol"),
                F.col("d").getItem("a").try_cast("bigint").alias("trade_id"),
                F.col("d").getItem("p").try_cast("double").alias("price"),
                F.col("d").getItem("q").try_cast("double").alias("qty"),
                F.col("d").getItem("T").try_cast("bigint").alias("ts_ms"),
                flag_true(F.col("d").getItem("m")).alias("is_buyer_maker"),
            ))


def kline_rows(lines: DataFrame) -> DataFrame:
    """Typed one-minute kline rows from kline archive lines.

    A line counts when it splits on commas into at least twelve fields and the
    first is an integer; headers and corrupt text drop out. The symbol is the
    archive name before ``-1m-``.
    """
    f = F.split("line", ",")
    parts = lines.select("archive", "line_no", f.alias("f"))
    first = F.trim(F.try_element_at("f", F.lit(1)))
    ok = (F.size("f") >= 12) & first.rlike(INTEGER_TEXT)
    cols = []
    for i, name in enumerate(KLINE_FIELDS, start=1):
        text = F.trim(F.try_element_at("f", F.lit(i)))
        if name == "ignore":
            cols.append(F.try_element_at("f", F.lit(i)).alias(name))
        elif name in KLINE_LONGS:
            cols.append(text.try_cast("bigint").alias(name))
        else:
            cols.append(text.try_cast("double").alias(name))
    return (parts.where(ok)
            .select("archive", "line_no",
                    F.regexp_extract("archive", KLINE_ARCHIVE_NAME, 1).alias("symbol"), *cols))


def file_klines(files: DataFrame) -> DataFrame:
    """Typed kline rows of landed monthly ZIP files (``file_id, name, content``), from the member
    named like the file with ``.csv`` for ``.zip``; the symbol comes from the file's name."""
    names = files.select("file_id", F.upper(F.substring_index("name", "-1m-", 1)).alias("symbol"))
    lines = zipped_lines(files, F.regexp_replace("name", r"\.zip$", ".csv"))
    return kline_rows(lines).drop("symbol").withColumn("file_id", F.col("archive").cast("bigint")).drop("archive").join(names, "file_id")


def kline_archive_report(lines: DataFrame) -> DataFrame:
    """Per kline archive: symbol, month, status (ok, header_only, corrupt) and row count."""
    f = F.split("line", ",")
    first = F.trim(F.try_element_at(f, F.lit(1)))
    is_row = (F.size(f) >= 12) & first.rlike(INTEGER_TEXT)
    agg = lines.groupBy("archive").agg(
        F.count(F.when(is_row, True)).cast("bigint").alias("n_rows"),
        F.min(first == "open_time").alias("all_header"),
    )
    status = (F.when(F.col("n_rows") > 0, F.lit("ok"))
              .when(F.col("all_header"), F.lit("header_only"))
              .otherwise(F.lit("corrupt")))
    return agg.select(
        "archive",
        F.regexp_extract("archive", KLINE_ARCHIVE_NAME, 1).alias("symbol"),
        F.regexp_extract("archive", KLINE_ARCHIVE_NAME, 2).alias("month"),
        status.alias("status"), "n_rows")
