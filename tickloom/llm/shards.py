"""Even and stable placement of rows on named shards through a lookup table."""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime, and over a hundred slots for each of up to 600 shards
SHARDS = tuple(f"shard-{k:03d}" for k in range(64))


def fill_table(shards: tuple[str, ...], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its place in ``shards``) that holds each slot.

    Every shard prefers the slots in an order of its own: from an offset in steps, which
    visits all slots since ``size`` is prime. Shards take turns, each claiming the first
    free slot of its order. So slots are shared evenly, and when a shard comes or goes,
    few slots change hands between the others.
    """
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be a prime number")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must have different names and be no more than slots")
    seeds = [int.from_bytes(blake2b(s.encode(), digest_size=16).digest()) for s in shards]
    at, steps = [x % size for x in seeds], [(x >> 64) % (size - 1) + 1 for x in seeds]
    table, left = [-1] * size, size
    while left:
        for shard in range(min(len(shards), size)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + steps[shard]) % size
            table[at[shard]] = shard
            left -= 1
            if not left:
                break
    return table


def place_on_shards(rows: DataFrame, key: str, shards: tuple[str, ...] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, found by the hash of ``key``.

    Rows with equal keys share a shard. Rows with a null key are spread by the hash of all
    their columns. Columns of ``rows`` named ``slot`` or ``shard`` are replaced. The table
    that goes to every executor has ``size`` rows, whatever the data.
    """
    rows = rows.drop(*(c for c in ("slot", "shard") if c != key))
    held = ",".join(map(str, fill_table(shards, size)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = (rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(held), ",")).alias("slot", "held"))
             .select("slot", F.get(names, F.col("held").cast("int")).alias("shard")))
    column = F.col(f"`{key}`")
    digest = F.when(column.isNull(), F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns))).otherwise(F.xxhash64(column))
    return rows.withColumn("slot", F.pmod(digest, F.lit(size)).cast("int")).join(F.broadcast(table), "slot").select(
        *(F.col(f"`{c}`") for c in rows.columns if c not in ("slot", "shard")), "slot", "shard")


def sharded_documents(spark, data_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return place_on_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
