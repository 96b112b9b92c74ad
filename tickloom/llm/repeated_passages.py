"""Exact removal of passages that earlier documents hold, by prefix-free parsing.

A rolling hash chooses trigger strings; they cut each text into phrases that overlap by
one byte less than the match length, so every string of that length lies whole in one
phrase and equal strings always have the same trigger. The phrases form a dictionary, the
sequence of their hashes is each document's parse:

1. Parses are dealt by trigger. A phrase that an earlier document also has is a copy and
   needs no further look; this settles most repeated text without moving it.
2. Distinct phrases with the same trigger may still overlap in part. Only these travel as
   text, once each, and the sorted suffixes of this dictionary show which of their strings
   occur in an earlier document.
3. Both findings return to the documents, where covered bytes are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.llm.hashing import PIECE, RADIX, U64, Substrings, list_column, mix, row_groups, text_buffer

TRIGGER = 20  # bytes of a trigger string
BLOCK_BYTES = 24 << 20  # text that one group of documents holds on average
POSITION = U64((1 << 22) - 1)


def next_prime(n: int) -> int:
    while n < 2 or any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def _phrases_of_piece(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Trigger hash, phrase hash, and first and last string start of every phrase."""
    if len(data) < length:
        return np.zeros(0, U64), np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = Substrings(data)
    hashes = text.hash_all(TRIGGER)
    least = (hashes & ~POSITION) | np.arange(len(hashes), dtype=U64)
    width, span = length - TRIGGER + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    at = (least & POSITION).astype(np.int64)
    inside = np.ones(len(at) + 1, dtype=bool)
    crossing = (offsets[1:, None] - np.arange(1, length)[None, :]).ravel()
    inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    inside[-1] = False
    change = np.concatenate([[True], at[1:] != at[:-1], [True]])
    first = np.flatnonzero(inside[:-1] & (change[:-1] | ~np.concatenate([[False], inside[:-2]])))
    last = np.flatnonzero(inside[:-1] & (change[1:] | ~inside[1:]))
    return mix(hashes[at[first]]), text.hash(first, last + length), first, last


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, trigger hash, phrase hash, first and last string start of all phrases, piece by
    piece. Long texts are read in overlapping pieces; a phrase may be cut in two there,
    which costs a look at its text but changes no result."""
    for low, high in row_groups(offsets):
        for at in range(offsets[low], max(offsets[high], offsets[low] + 1), 4 * PIECE):
            end = min(offsets[high], at + 4 * PIECE + length - 1)
            ends = np.clip(offsets[low:high + 1], at, end) - at
            trigger, phrase, first, last = _phrases_of_piece(data[at:end], ends, length)
            row = np.searchsorted(offsets[low:high + 1], first + at, side="right") - 1 + low
            yield row, trigger, phrase, first + at, last + at


def _pair(ids: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """One key for a document and a phrase."""
    return mix(phrase ^ (ids.view(U64) * U64(RADIX)))


def _flat(table: pa.Table, name: str) -> np.ndarray:
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _dealt(part: np.ndarray, name: str, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """One row per part with lists of what belongs to it."""
    order = np.argsort(part, kind="stable")
    parts, counts = np.unique(part, return_counts=True)
    kind = {np.dtype(np.int64): pa.int64(), np.dtype(np.int32): pa.int32()}
    return {name: pa.array(parts.astype(np.int64))} | {
        k: list_column(v[order], counts, kind[v.dtype]) for k, v in columns.items()}


def _parse(length: int, parts: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            found = [(ids[row], trigger, phrase) for row, trigger, phrase, _, _ in
                     phrases(*text_buffer(batch.column("text")), length)]
            if not found:
                continue
            doc, trigger, phrase = (np.concatenate(x) for x in zip(*found))
            once = np.sort(np.unique(_pair(doc, phrase), return_index=True)[1])
            doc, trigger, phrase = doc[once], trigger[once], phrase[once]
            yield pa.RecordBatch.from_pydict(_dealt((trigger % U64(parts)).astype(np.int64), "part", {
                "trigger": (trigger >> U64(32)).astype(np.uint32).view(np.int32),
                "phrase": phrase.view(np.int64), "doc": doc}))
    return read


def _settle(blocks: int):
    """Of all phrases with the same triggers: copies of earlier ones, and those to look into."""
    def read(table: pa.Table) -> pa.Table:
        trigger, phrase, doc = (_flat(table, c) for c in ("trigger", "phrase", "doc"))
        order = np.lexsort((doc, phrase, trigger))
        trigger, phrase, doc = trigger[order], phrase[order], doc[order]
        new_trigger = np.concatenate([[True], trigger[1:] != trigger[:-1]])[:len(doc)]
        new = new_trigger | np.concatenate([[True], phrase[1:] != phrase[:-1]])[:len(doc)]
        starts = np.flatnonzero(new)
        earliest = doc[starts]
        copy = doc > np.repeat(earliest, np.diff(np.append(starts, len(doc))))
        out = [_dealt(doc[copy] % blocks, "block", {"doc": doc[copy], "phrase": phrase[copy]})]
        groups = np.flatnonzero(new_trigger[starts])
        if len(groups):
            mixed = np.minimum.reduceat(earliest, groups) != np.maximum.reduceat(earliest, groups)
            mixed = np.repeat(mixed, np.diff(np.append(groups, len(starts))))
            some = starts[mixed]
            out.append(_dealt(doc[some] % blocks, "block", {"doc": doc[some], "phrase": phrase[some]}))
        tables = [pa.table(x | {"copy": pa.array([k == 0] * len(x["block"]), pa.bool_())}) for k, x in enumerate(out)]
        return pa.concat_tables(tables)
    return read


def _look_up(length: int, parts: int):
    """The text of each phrase that has to be looked into."""
    def read(docs: pa.Table, asked: pa.Table) -> pa.Table:
        names = {"part": pa.int64(), "doc": pa.int64(), "phrase": pa.int64(), "text": pa.binary()}
        wanted = np.unique(_pair(_flat(asked, "doc"), _flat(asked, "phrase").view(U64)))
        docs = docs.filter(pa.array(np.isin(docs.column("id").to_numpy(), _flat(asked, "doc"))))
        ids, (data, offsets) = docs.column("id").to_numpy(), text_buffer(docs.column("text"))
        out = {k: [] for k in names}
        for row, trigger, phrase, first, last in phrases(data, offsets, length):
            key = _pair(ids[row], phrase)
            chosen = np.flatnonzero(np.isin(key, wanted))
            chosen = chosen[np.unique(key[chosen], return_index=True)[1]]
            out["part"].append((trigger[chosen] % U64(parts)).astype(np.int64))
            out["doc"].append(ids[row[chosen]])
            out["phrase"].append(phrase[chosen].view(np.int64))
            out["text"] += [data[a:b].tobytes() for a, b in zip(first[chosen], last[chosen] + length)]
        arrays = [pa.array(np.concatenate([*v, np.zeros(0, np.int64)]), pa.int64()) if k != "text" else pa.array(v, pa.binary())
                  for k, v in out.items()]
        return pa.table(arrays, names=list(names))
    return read


def _sort_suffixes(length: int, blocks: int):
    """Which strings of each phrase start in an earlier document too, as bits of ``starts``."""
    def read(table: pa.Table) -> pa.Table:
        doc, phrase = (table.column(c).to_numpy() for c in ("doc", "phrase"))
        lengths = np.array([len(x) for x in table.column("text").to_pylist()], dtype=np.int64)
        data = np.frombuffer(b"".join(table.column("text").to_pylist()), np.uint8)
        counts = lengths - length + 1
        owner = np.repeat(np.arange(len(doc)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[(np.cumsum(lengths) - lengths)[owner] + within]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{length}").ravel()
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        earliest = np.repeat(np.minimum.reduceat(doc[owner[order]], starts), np.diff(np.append(starts, len(order))))
        seen = np.zeros(len(doc), dtype=np.int64)
        hit = earliest < doc[owner[order]]
        np.bitwise_or.at(seen, owner[order][hit], np.int64(1) << within[order][hit])
        kept = seen != 0
        return pa.table(_dealt(doc[kept] % blocks, "block", {"doc": doc[kept], "phrase": phrase[kept], "starts": seen[kept]}))
    return read


def _cut(length: int):
    def read(docs: pa.Table, notes: pa.Table) -> pa.Table:
        keys = _pair(_flat(notes, "doc"), _flat(notes, "phrase").view(U64))
        order = np.argsort(keys)
        keys, bits = keys[order], _flat(notes, "starts")[order]
        ids, (data, offsets) = docs.column("id").to_numpy(), text_buffer(docs.column("text"))
        touched = np.isin(ids, _flat(notes, "doc"))
        kept, spans = [], []
        for low, high in row_groups(offsets):
            base = offsets[low]
            depth = np.zeros(offsets[high] - base + 1, dtype=np.int32)
            for row, _, phrase, first, last in phrases(data, offsets[low:high + 1], length) if touched[low:high].any() else ():
                key = _pair(ids[row + low], phrase)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                found = keys[at] == key
                whole = found & (bits[at] == -1)
                np.add.at(depth, first[whole] - base, 1)
                np.add.at(depth, last[whole] + length - base, -1)
                part = np.flatnonzero(found & ~whole)
                which, start = np.nonzero((bits[at[part]][:, None] >> np.arange(length - TRIGGER + 1)) & 1)
                np.add.at(depth, first[part[which]] + start - base, 1)
                np.add.at(depth, first[part[which]] + start + length - base, -1)
            gone = np.cumsum(depth[:-1]) > 0
            for row in range(low, high):
                lo, hi = offsets[row] - base, offsets[row + 1] - base
                text = data[offsets[row]:offsets[row + 1]]
                if not touched[row]:
                    kept.append(text.tobytes())
                    spans.append([])
                    continue
                cut = gone[lo:hi]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], cut, [False]]).astype(np.int8)))
                kept.append(text[~cut].tobytes())
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([docs.column("id"), docs.column("rest"), pa.array(kept, pa.binary()), pa.array(spans, kind)],
                        names=["id", "rest", "kept", "removed"])
    return read


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             length: int = 50) -> DataFrame:
    """``docs`` with ``kept`` (binary: the UTF-8 text without repeated bytes) and ``removed``
    (array of start and end offsets of the maximal runs cut out).

    A byte is repeated when a string of ``length`` bytes that covers it also starts in a
    document with a smaller id. Strings are judged on the input and never cross documents.

    Null texts read as empty and stay so. Rows without an id keep their text and count for
    no other row. Rows that repeat an id are one document: none removes text of another.
    Columns of ``docs`` named ``kept`` or ``removed``, in any case, are replaced.
    """
    if not TRIGGER + 1 < length <= TRIGGER + 62:
        raise ValueError(f"length must be from {TRIGGER + 2} to {TRIGGER + 62} bytes")
    columns = [c for c in docs.columns if c.lower() not in ("kept", "removed")]
    docs = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"),
                       F.struct(*(F.col(f"`{c}`") for c in columns)).alias("rest"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES)
    blocks = next_prime(parts)
    numbered = docs.where("id is not null").withColumn("block", F.pmod("id", F.lit(blocks)))

    parsed = numbered.select("id", "text").mapInArrow(
        _parse(length, parts), "part long, trigger array<int>, phrase array<long>, doc array<long>")
    settled = parsed.groupBy("part").applyInArrow(
        _settle(blocks), "block long, doc array<long>, phrase array<long>, copy boolean").checkpoint()
    asked = settled.where("not copy")
    texts = numbered.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        _look_up(length, parts), "part long, doc long, phrase long, text binary")
    partial = texts.groupBy("part").applyInArrow(
        _sort_suffixes(length, blocks), "block long, doc array<long>, phrase array<long>, starts array<long>")
    notes = settled.where("copy").select("block", "doc", "phrase", F.transform("doc", lambda _: F.lit(-1).cast("long")).alias("starts"))
    cut = numbered.groupBy("block").cogroup(notes.unionByName(partial).groupBy("block")).applyInArrow(
        _cut(length), T.StructType([T.StructField("id", T.LongType()), docs.schema["rest"],
                                    T.StructField("kept", T.BinaryType()),
                                    T.StructField("removed", T.ArrayType(T.StructType([
                                        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))]))
    unnumbered = docs.where("id is null").select(
        "id", "rest", F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("kept"),
        F.array().cast(cut.schema["removed"].dataType).alias("removed"))
    return cut.unionByName(unnumbered).select("rest.*", "kept", "removed")


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """How much of each document earlier documents hold already, and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_passages(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
