"""Column expressions shared by the operators."""

from tickloom.functions.exprs import (
    bucket_start,
    flag_true,
    interval_ms,
    norm_symbol,
    price_bucket_index,
    signed_delta,
    trade_order,
)

__all__ = [
    "bucket_start",
    "flag_true",
    "interval_ms",
    "norm_symbol",
    "price_bucket_index",
    "signed_delta",
    "trade_order",
]
