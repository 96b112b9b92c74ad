"""Whitening of embeddings from exact integer moments, counted bit by bit.

Entries become fixed-point integers. Each dimension is shifted to start at zero and cut into
bit planes, and a plane's bits are packed across rows into 64-bit words. Two planes have as
many ones in common as the population count of their AND; weighted by their places, these
counts add up to exact cross-products, whatever the order of rows and tasks. The covariance
is centred as integers too, so only its eigenvectors are subject to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.hashing import list_column
from tickloom.session import checkpoint_root

SCALE = 256
ENTRIES_AT_ONCE = 1 << 20
PART = 32  # bits of the parts that sums are handed on in


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of every column and of the products of every two, as Python integers."""
    rows, dims = x.shape
    least = x.min(axis=0)
    shifted = x.view(np.uint64) - least.view(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((bits, dims, -(-rows // 64) * 8), np.uint8)
    for k in range(bits):
        plane = np.packbits((shifted >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=0)
        planes[k, :, :len(plane)] = plane.T
    words = planes.view(np.uint64)
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object  # whole numbers of any size where needed
    places = np.array([1 << k for k in range(bits)], kind)
    sums = places @ np.bitwise_count(words).sum(axis=2, dtype=np.int64).astype(kind)
    products = np.zeros((dims, dims), kind)
    for k in range(bits):
        for i in range(dims):
            common = np.bitwise_count(words[k, i] & words).sum(axis=2, dtype=np.int64).astype(kind)
            products[i] += places[k] * (places @ common)
    least, sums = least.astype(object), sums.astype(object)
    back = np.outer(least, sums)
    return sums + rows * least, products.astype(object) + back + back.T + rows * np.outer(least, least)


def _moments(dims: int) -> Callable:
    """Row count, sums and cross-products of a task's vectors, each number in parts of 32 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + dims + dims * dims, object)
        for x in _rows(batches, dims):
            sums, products = cross_products(x)
            total += np.concatenate([np.array([len(x)], object), sums, products.ravel()])
        parts = [(cell, place, (-1 if value < 0 else 1) * (abs(value) >> PART * place & (1 << PART) - 1))
                 for cell, value in enumerate(total.tolist()) for place in range(-(-abs(value).bit_length() // PART))]
        columns = zip(*parts) if parts else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cell", "place", "part"])
    return run


def _rows(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    step = max(64, ENTRIES_AT_ONCE // dims)
    for batch in batches:
        x = batch.column("x").flatten().to_numpy().reshape(-1, dims)
        yield from (x[i:i + step] for i in range(0, len(x), step))


class Whitening(NamedTuple):
    """A fitted whitening: how many vectors it saw, their sums, and the leading components."""
    n: int
    sums: list[int]
    directions: np.ndarray  # one column for each component, divided by the root of its eigenvalue
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array([s / self.n for s in self.sums])) @ self.directions

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Squared distance of n times each vector from the sums; null where a long can't hold it."""
        sums = np.array([s % (1 << 64) for s in self.sums], np.uint64).view(np.int64)
        exact = ((x * np.int64(self.n) - sums) ** 2).sum(axis=1)  # right whenever the result fits, as overflow wraps
        size = ((x - np.array([s / self.n for s in self.sums])) ** 2).sum(axis=1) * float(self.n) ** 2
        return pa.array(exact, mask=size > 2.0 ** 63 * (1 - 1e-9))


def fit_whitening(vectors: DataFrame, dims: int, components: int) -> Whitening | None:
    """Fit on all rows of ``x`` (array<long> of length ``dims``). The driver receives the summed
    moments only, some ``dims`` squared numbers."""
    parts = vectors.mapInArrow(_moments(dims), "cell long, place long, part long").groupBy("cell", "place").agg(F.sum("part"))
    total = np.zeros(1 + dims + dims * dims, object)
    for cell, place, part in parts.collect():
        total[cell] += part << PART * place
    n, sums, products = total[0], total[1:dims + 1], total[dims + 1:].reshape(dims, dims)
    if not n:
        return None
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    spread = values > trace * dims * np.finfo(np.float64).eps
    scale = np.where(spread, 1 / np.sqrt(np.where(spread, values, 1)), np.nan)
    return Whitening(n, sums.tolist(), axes * scale, np.where(spread, values, 0) / (trace or 1))


def _whitened(fit: Whitening, dims: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, dims)
            values = fit.apply(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), fit.deviation(x), list_column(values.ravel(), np.full(len(x), values.shape[1]), pa.float64())],
                ["id", "deviation", "whitened"])
    return run


def _identity_error(whitened: DataFrame, used: list[int]) -> float | None:
    """Largest difference between the covariance of whitened vectors and the identity."""
    if not used:
        return None
    at = {k: F.col("whitened")[k] for k in used}
    pairs = [F.abs(F.covar_pop(at[i], at[j]) - F.lit(float(i == j))) for i in used for j in used if i <= j]
    return max(whitened.agg(*pairs).first())


def whitened_embeddings(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                        components: int = 4) -> DataFrame:
    """One row per vector and component: ``id, component, n, deviation, whitened, explained, identity_error``.

    Entries are read as whole multiples of 1/256, rounded down. The whitening is fitted on each
    different vector once, ``n`` in all: ``whitened`` is the centred vector projected on the
    component, in units of the standard deviation there; ``explained`` the component's share of
    the total variance; ``deviation`` the exact squared distance of ``n`` times the vector from
    the sum of all, null beyond 2**63; ``identity_error`` how far the covariance of the whitened
    vectors is from the identity.

    Vectors that are null or empty, or hold null, infinite or NaN entries, are left out, and so
    are those of another length than most different vectors have (the longest, if lengths tie).
    Where vectors do not vary along a component, ``whitened`` is null and ``explained`` zero.
    Repeated rows each get their own; other columns are ignored, whatever their names.
    """
    checkpoint_root(table.sparkSession)
    whole = F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    x = F.transform("vector", lambda c: F.floor(c * SCALE))
    rows = (table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(whole & (F.size("vector") > 0)).select("id", x.alias("x")))
    different = rows.select("x").distinct().checkpoint()
    lengths = different.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = lengths.dims if lengths else 1
    alike = F.size("x") == dims
    fit = fit_whitening(different.where(alike), dims, components) or Whitening(1, [0] * dims, np.zeros((dims, 0)), np.zeros(0))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>"
    used = np.flatnonzero(fit.explained).tolist()
    seen = different.where(alike).select(F.lit(None).cast(rows.schema["id"].dataType).alias("id"), "x")
    error = _identity_error(seen.mapInArrow(_whitened(fit, dims), schema), used)
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>")
    return (rows.where(alike).mapInArrow(_whitened(fit, dims), schema)
            .select("id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("at", "of"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    F.nanvl("of.whitened", F.lit(None)).alias("whitened"), "of.explained",
                    F.lit(error).cast("double").alias("identity_error")))


def whitened_vectors(spark, data_dir: str) -> DataFrame:
    """Every stored embedding along the four directions in which embeddings vary most."""
    return whitened_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
