"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A tree node splits fingerprints by their Hamming distance from a vantage point. Two
fingerprints ``reach`` bits apart differ by as much at most in their distance from it, so
only those near the border of a node can have partners on its other side: these visit it,
and every other branch is pruned. The upper nodes deal fingerprints out to shards; each
shard grows the rest of the tree over its own and searches it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickloom.llm.components import connected_components, join_classes, unite
from tickloom.llm.hashing import PIECE, text_buffer
from tickloom.session import checkpoint_root

BLANK = re.compile(rb"[\x20\x09-\x0D]")
SEED = 42
LEAF = 256  # fingerprints compared with each other without further splits
GUESTS_AT_ONCE = 1 << 14
VANTAGES = 8  # points tried as the vantage of a node
MOST_SHARDS = 4096
SAMPLED = 64  # fingerprints per shard that the upper nodes are fitted on

Rows = np.ndarray  # row numbers
Node = tuple[np.uint64, int, "Node | int", "Node | int"]


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Hashes of all ``size``-word shingles of a lower-cased text, repeats included, a piece of
    the text at a time; fewer words make one shingle."""
    start, words, known = 0, [], False
    while start < len(text):
        gap = BLANK.search(text, start + PIECE)
        end = gap.end() if gap else len(text)
        words += text[start:end].split()
        start = end
        if len(words) >= size or (words and start == len(text) and not known):
            joined, n = b" ".join(words), min(size, len(words))
            ends = np.cumsum([len(w) + 1 for w in words])
            begins = [0, *ends[:-1].tolist()]
            yield np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins, (ends[n - 1:] - 1).tolist())], np.uint64)
            words, known = words[len(words) - size + 1:] if size > 1 else [], True


def fingerprint(text: bytes, size: int) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it set."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text.lower(), size):
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            prints = [fingerprint(data[a:b].tobytes(), shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "fingerprint"])
    return run


def choose_vantage(points: np.ndarray, reach: int) -> tuple[np.uint64, int]:
    """The vantage point and radius that leave the fewest pairs to compare on both sides,
    those of visitors to the outer one included."""
    best = np.inf, points[0], 0
    for vantage in points[::max(1, len(points) // VANTAGES)]:
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65)).astype(np.float64)
        visitors = within - np.concatenate([np.zeros(reach), within[:65 - reach]])
        outer = len(points) - within
        pairs = within ** 2 + outer ** 2 + outer * visitors
        radius = int(np.argmin(pairs))
        best = min(best, (pairs[radius], vantage, radius))
    return best[1:]


def branch(points: np.ndarray, home: Rows, guests: Rows, vantage: np.uint64, radius: int, reach: int) -> list[tuple[Rows, Rows]]:
    """Rows that live inside and outside the radius, each with the guests that may have partners there.
    Of two partners on different sides only the inner one visits, so each pair meets once."""
    near, far = np.bitwise_count(points[home] ^ vantage), np.bitwise_count(points[guests] ^ vantage)
    visitors = home[(near <= radius) & (near + reach > radius)]
    return [(home[near <= radius], guests[far <= radius + reach]),
            (home[near > radius], np.concatenate([visitors, guests[far + reach > radius]]))]


def grow_tree(points: np.ndarray, shards: int, reach: int) -> Node | int:
    """Upper nodes fitted on a sample; leaves are numbers of shards that hold about as many points each."""
    numbers = iter(range(shards))

    def grow(points: np.ndarray, shards: int) -> Node | int:
        if shards < 2 or len(points) < 2:
            return next(numbers)
        vantage, radius = choose_vantage(points, reach)
        inside = np.bitwise_count(points ^ vantage) <= radius
        part = min(max(round(shards * inside.mean()), 1), shards - 1)
        return vantage, radius, grow(points[inside], part), grow(points[~inside], shards - part)

    return grow(points, shards)


def _deal(tree: Node | int, reach: int):
    """Sends each fingerprint to the shard where it lives and to those that it visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            open_ = [(tree, np.arange(len(points)), np.arange(0))]
            while open_:
                node, home, guests = open_.pop()
                if not len(home) + len(guests):
                    continue
                if isinstance(node, tuple):
                    vantage, radius, *below = node
                    open_ += [(n, *rows) for n, rows in zip(below, branch(points, home, guests, vantage, radius, reach))]
                    continue
                rows = pa.array(np.concatenate([home, guests]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), node, np.int32)), pa.array(np.arange(len(rows)) < len(home)),
                     batch.column("id").take(rows), batch.column("fingerprint").take(rows)],
                    ["shard", "home", "id", "fingerprint"])
    return run


def _search(reach: int):
    """Links each row of a shard with the first row that it is connected to there."""
    def run(shard: pa.Table) -> pa.Table:
        points = shard.column("fingerprint").to_numpy().view(np.uint64)
        home = shard.column("home").to_numpy()
        roots, found, n_found = np.arange(len(points)), [], 0
        open_ = [(np.flatnonzero(home), np.flatnonzero(~home))]
        while open_:
            home, guests = open_.pop()
            if len(home) > LEAF:
                open_ += branch(points, home, guests, *choose_vantage(points[home], reach), reach)
                continue
            for i in range(0, len(guests) + 1 if len(home) else 0, GUESTS_AT_ONCE):
                others = np.concatenate([home, guests[i:i + GUESTS_AT_ONCE]])
                a, b = np.nonzero(np.bitwise_count(points[home][:, None] ^ points[others]) <= reach)
                found.append((home[a], others[b]))
                n_found += len(a)
            if n_found > len(points) + (1 << 20):
                unite(roots, *map(np.concatenate, zip(*found)))
                found, n_found = [], 0
        if found:
            unite(roots, *map(np.concatenate, zip(*found)))
        ids, linked = shard.column("id").to_numpy(), np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})
    return run


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3, reach: int = 2) -> DataFrame:
    """One row per document: ``id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``reach`` bits, and
    ``component_id`` is the smallest id reachable over links. Words are runs without ASCII
    white space, A-Z lower-cased, joined by single spaces to shingles; a text with fewer words
    than a shingle counts as one. Null texts and texts without words have fingerprint zero,
    which is linked like any other.

    Rows without an id are left out; each row of a repeated id has its own fingerprint. Other
    columns of ``docs`` are ignored, whatever their names. The upper nodes of the tree are
    fitted on a sample of 64 fingerprints for each of 4096 shards at most; every fingerprint
    is searched.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    prints = docs.mapInArrow(_fingerprints(shingle_words), "id long, fingerprint long").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    total = classes.count()
    shards = min(MOST_SHARDS, ceil(sqrt(total / LEAF)))
    sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, total // (SAMPLED * max(1, shards))))) == 0
    sample = np.array(sorted(r[0] for r in classes.where(sampled).select("fingerprint").collect()), np.int64).view(np.uint64)
    tree = grow_tree(np.random.default_rng(SEED).permutation(sample), shards, reach) if shards else 0
    dealt = classes.select("id", "fingerprint").mapInArrow(_deal(tree, reach), "shard int, home boolean, id long, fingerprint long")
    links = dealt.groupBy("shard").applyInArrow(_search(reach), "a long, b long")
    grouped = connected_components(links).withColumnRenamed("node", "id")
    classes = classes.join(grouped, "id", "left").select(
        "fingerprint", "copies", F.coalesce("component", "id").alias("component_id")).checkpoint()
    return join_classes(prints, classes, "fingerprint").select("id", "fingerprint", "component_id")


def similar_fingerprints(spark, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of documents with nearly the same one."""
    groups = fingerprint_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
