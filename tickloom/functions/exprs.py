"""Scalar column expressions: time buckets, symbols, intervals, flags and deltas.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# All characters that count as white space in raw input.
WHITE_SPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
               + "".join(map(chr, range(0x2000, 0x200B))))

# Interval units accepted after the number: none or m = minutes, h = hours, d = days.
INTERVAL_UNITS_MS = {"": MINUTE_MS, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts, interval) -> Column:
    """Epoch-aligned bucket start: ``ts - (ts mod interval)`` with the modulus toward
    negative infinity (``pmod``), so times before 1970 bucket correctly too."""
    ts = _col(ts)
    iv = interval if isinstance(interval, Column) else F.lit(int(interval))
    return ts - F.pmod(ts, iv)


def stripped(c) -> Column:
    """Text without the white space around it, tabs and line ends included."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def norm_symbol(c) -> Column:
    """Trimmed, upper-cased symbol; null stays null."""
    return F.upper(stripped(c))


def interval_ms(c) -> Column:
    """Parse an interval argument to milliseconds, or null when it is not valid.

    The text is trimmed and lower-cased and must be ``N``, ``Nm``, ``Nh`` or ``Nd``
    with N a positive integer; bare N means minutes, so ``1M`` is one minute.
    """
    text = F.lower(stripped(c))
    pattern = r"^([0-9]+)([mhd]?)$"
    number = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast("bigint"))
    unit = F.regexp_extract(text, pattern, 2)
    unit_ms = (F.when(unit == "h", F.lit(HOUR_MS))
               .when(unit == "d", F.lit(DAY_MS))
               .otherwise(F.lit(MINUTE_MS)))
    return F.when(number > 0, F.try_multiply(number, unit_ms)).cast("bigint")


def signed_delta(qty="qty", is_buyer_maker="is_buyer_maker") -> Column:
    """Quantity signed by aggressor side: ``-qty`` when the buyer was the maker."""
    return F.when(_col(is_buyer_maker), -_col(qty)).otherwise(_col(qty))


def flag_true(c) -> Column:
    """Text flag coercion: true only for ``true`` in any case (trimmed) or ``1``."""
    text = F.lower(stripped(_col(c).cast("string")))
    return F.coalesce(text.isin("true", "1"), F.lit(False))


def trade_order(ts="ts_ms", trade_id="trade_id") -> Column:
    """The trade order key ``(ts_ms, trade_id)`` as a comparable struct."""
    return F.struct(_col(ts).alias("ts_ms"), _col(trade_id).alias("trade_id"))


def price_bucket_index(price, size) -> Column:
    """Integer index of a price bucket, ``floor(price / size)`` in doubles.

    Grouping on the index keeps bucket keys exact; the bucket label is
    ``index * size``, which reproduces the double arithmetic of the label.
    """
    s = size if isinstance(size, Column) else F.lit(float(size))
    return F.floor(_col(price) / s)
