"""Near-duplicate documents by MinHash candidates and sequential Bayesian verification.

Documents with the same set of word shingles collapse to one member first. MinHash
signatures are cut into bands; members that share a band are candidates, and each is
compared with one member chosen at random per shared band rather than with all of them.
A comparison reads the two signatures batch by batch and stops as soon as the posterior
chance that the sets are similar enough falls under ``miss``. Survivors are confirmed on
the full shingle sets. Where a band's members then still lie in different groups, those
outside the largest group meet newly chosen members, for as long as that joins most of
them. What is left is compared in full, in blocks of a band's members that travel with
their sets, so that no link is lost to the choice and no pair is written down.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.llm.components import connected_components, join_classes, unite, written
from tickloom.llm.hashing import RADIX, U64, hashed_words, list_column, mix
from tickloom.session import checkpoint_root

BANDS, ROWS_PER_BAND = 32, 5  # a pair at 0.8 shares no band with a chance of 3e-6
BATCH = 32  # signature values compared before each look at the posterior
FULL = 256  # comparisons for each row of bands with several groups that are made without further rounds
MINORS, OTHERS = 512, 4096  # members of a band that a task compares with each other


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles; fewer words make one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    h = words[:len(words) - size + 1].copy()
    for i in range(1, size):
        h = h * U64(RADIX) + words[i:len(words) - size + 1 + i]
    return np.unique(mix(h))


def signature(shingles: np.ndarray, length: int = BANDS * ROWS_PER_BAND) -> np.ndarray:
    """For each of ``length`` random multiplications, 16 bits that tell which shingle gets the
    smallest value. Different shingles agree by chance once in 65,536 cases, which only adds candidates."""
    factors = mix(np.arange(length, dtype=U64) + U64(1)) | U64(1)
    least = np.full(length, np.iinfo(U64).max, dtype=U64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (factors[:, None] * shingles[None, i:i + 4096]).min(axis=1))
    return (mix(least) >> U64(48)).astype(np.uint16)


def fewest_matches(similarity: float, miss: float, length: int = BANDS * ROWS_PER_BAND) -> list[tuple[int, int]]:
    """For each number of compared signature values, the fewest matches that leave a chance
    of at least ``miss`` that the similarity reaches the threshold, from a uniform prior."""
    out = []
    for n in range(BATCH, length + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        out.append((n, m))
    return out


def _sets(shingle_words: int) -> Callable:
    """Turns (id, text) batches into the hashed shingle set of each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(w, shingle_words) for w in hashed_words(batch.column("text"))]
            flat = np.concatenate([*sets, np.zeros(0, U64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), list_column(flat, np.array([len(s) for s in sets], dtype=np.int64), pa.int64())],
                ["id", "shingles"])
    return read


def _profiles(shingle_words: int) -> Callable:
    """Turns (id, text) batches into set sizes, set digests and signatures."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for words in hashed_words(batch.column("text")):
                s = shingle_hashes(words, shingle_words)
                sizes.append(len(s))
                both = (int(np.bitwise_xor.reduce(mix(s + U64(k)))) if len(s) else 0 for k in (1, 2))
                digests.append(b"".join(x.to_bytes(8, "little") for x in both) if len(s) else None)
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())], ["id", "n_shingles", "digest", "signature"])
    return read


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band of each signature."""
    s = signatures.reshape(-1, BANDS, ROWS_PER_BAND)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=U64), s.shape[:2])
    for i in range(ROWS_PER_BAND):
        keys = mix(keys * U64(RADIX) + s[:, :, i])
    return keys.view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = band_keys(_signatures(batch.column("signature")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), list_column(keys.ravel(), np.full(len(keys), BANDS), pa.int64())], ["id", "bands"])


def likely_pairs(left: np.ndarray, right: np.ndarray, limits: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose two signatures pass every look, and their numbers of matches."""
    alive, matches, done = np.arange(len(right)), np.zeros(len(right), np.int64), 0
    for n, fewest in limits:
        matches[alive] += (left[alive if len(left) > 1 else slice(None), done:n] == right[alive, done:n]).sum(axis=1)
        alive, done = alive[matches[alive] >= fewest], n
    return alive, matches[alive]


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _likely(limits: list[tuple[int, int]]) -> Callable:
    """Keeps the pairs whose signatures pass every look; adds their number of matches."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive, matches = likely_pairs(_signatures(batch.column("left")), _signatures(batch.column("right")), limits)
            kept = batch.select(["a", "b"]).take(pa.array(alive))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(matches)], ["a", "b", "matches"])
    return read


class Block:
    """Members of one band: those ``asked``, and others that each of them is compared with."""

    def __init__(self, rows: pa.Table, limits: list[tuple[int, int]]):
        self.rows, self.limits = rows.combine_chunks(), limits
        self.signatures, self.component = _signatures(rows["signature"]), rows["component"].to_numpy()
        keys = band_keys(self.signatures)
        self.keys, self.band = keys, rows["band"][0].as_py()
        asked = rows["asked"].to_numpy()
        self.asked, self.others = np.flatnonzero(asked), np.flatnonzero(~asked)

    def likely(self, i: int) -> np.ndarray:
        """Likely partners of row ``i`` in other groups, if this is the first band that they share."""
        open_ = self.others[self.component[self.others] != self.component[i]]
        first = np.argmax(self.keys[open_] == self.keys[i], axis=1)
        open_ = open_[self.keys[i][first] == self.band]
        return open_[likely_pairs(self.signatures[i:i + 1], self.signatures[open_], self.limits)[0]]


def _hopeful(limits: list[tuple[int, int]]) -> Callable:
    """The rows of a block that have a likely partner there: only their sets are needed."""
    def read(rows: pa.Table) -> pa.Table:
        block, kept = Block(rows, limits), np.zeros(len(rows), bool)
        for i in block.asked:
            partners = block.likely(i)
            kept[partners] = True
            kept[i] = len(partners) > 0
        return block.rows.filter(pa.array(kept))
    return read


def _compare(limits: list[tuple[int, int]], percent: int) -> Callable:
    """Compares likely partners of a block on full sets. Links each member with the first that it
    is connected to there."""
    def read(rows: pa.Table) -> pa.Table:
        block = Block(rows, limits)
        ids, sizes = block.rows["id"].to_numpy(), pc.list_value_length(block.rows["shingles"]).to_numpy()
        shingles, place = np.unique(pc.list_flatten(block.rows["shingles"]).to_numpy(), return_inverse=True)
        starts, roots = np.concatenate([[0], np.cumsum(sizes)]), np.arange(len(ids))
        for i in block.asked:
            open_ = block.likely(i)
            open_ = open_[roots[open_] != roots[i]]
            held = np.zeros(len(shingles), bool)
            held[place[starts[i]:starts[i + 1]]] = True
            shared = np.array([np.count_nonzero(held[place[starts[j]:starts[j + 1]]]) for j in open_], np.int64)
            linked = open_[shared * 100 >= (sizes[i] + sizes[open_] - shared) * percent]
            unite(roots, np.full(len(linked), i), linked)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})
    return read


def _links(pairs: DataFrame, members: DataFrame, docs: DataFrame, shingle_words: int, percent: int, miss: float) -> DataFrame:
    """The likeliest ``b`` of each ``a`` among the pairs, if confirmed on full sets."""
    for side, signature in (("a", "left"), ("b", "right")):
        pairs = pairs.join(members.select(F.col("id").alias(side), F.col("signature").alias(signature)), side)
    likely = pairs.select("a", "b", "left", "right").mapInArrow(
        _likely(fewest_matches(percent / 100, miss)), "a long, b long, matches long")
    likely = written(likely.groupBy("a").agg(F.max_by("b", F.struct("matches", "b")).alias("b")), "likely-pairs")
    sets = _sets_of(likely.select(F.explode(F.array("a", "b")).alias("id")), docs, shingle_words)
    sides = (likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
             .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    return (sides.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right") - shared).alias("union"))
            .where(F.col("shared") * 100 >= F.col("union") * percent).select("a", "b").checkpoint())


def _sets_of(ids: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle sets of the given documents. The ids are written first, so that their size decides
    whether they travel to the texts or meet them in a shuffle."""
    return docs.join(written(ids.distinct(), "asked-ids"), "id", "left_semi").mapInArrow(_sets(shingle_words), "id long, shingles array<long>")


def _compared_in_full(open_: DataFrame, members: DataFrame, docs: DataFrame, shingle_words: int, percent: int, miss: float) -> DataFrame:
    """Links that tie all minor members of bands to the members of other groups that they are linked with there."""
    place = F.xxhash64("id", F.lit("block"))
    rows, columns = F.ceil(F.col("minors") / MINORS).cast("int"), F.ceil(F.col("size") / OTHERS).cast("int")
    asked = open_.where("minor").select(
        "id", "band", "component", F.lit(True).alias("asked"), F.pmod(place, rows).cast("int").alias("row"),
        F.explode(F.sequence(F.lit(0), columns - 1)).alias("column"))
    others = open_.select(
        "id", "band", "component", F.lit(False).alias("asked"), F.explode(F.sequence(F.lit(0), rows - 1)).alias("row"),
        F.pmod(place, columns).cast("int").alias("column"))
    limits, block = fewest_matches(percent / 100, miss), ["band", "row", "column"]
    met = asked.unionByName(others).join(members.select("id", "signature"), "id")
    hopeful = written(met.groupBy(block).applyInArrow(_hopeful(limits), met.schema), "hopeful-members")
    sets = _sets_of(hopeful.select("id"), docs, shingle_words)
    return hopeful.join(sets, "id").groupBy(block).applyInArrow(_compare(limits, percent), "a long, b long")


def _hubs(banded: DataFrame, round_: int) -> DataFrame:
    """``band, hub``: a member chosen at random for each band, another in each round."""
    return banded.groupBy("band").agg(F.min_by("id", F.struct(F.xxhash64("band", "id", F.lit(round_)), "id")).alias("hub"))


def _open_bands(banded: DataFrame, links: DataFrame) -> DataFrame:
    """``id, band, component, minor, minors, size`` of the bands that hold several groups: ``minor``
    tells the members outside the largest group, ``minors`` and ``size`` count these and all members."""
    placed = (banded.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
              .select("id", "band", F.coalesce("component", "id").alias("component")))
    groups = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    bands = (groups.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("size"),
                                        (F.sum("n") - F.max("n")).alias("minors")).where("minors > 0"))
    return (placed.join(bands, "band").select("id", "band", "component", (F.col("component") != F.col("main")).alias("minor"),
                                        "minors", "size").checkpoint())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """One row per document: ``id, n_shingles, component_id, kept``.

    Two documents are linked when at least ``percent`` of their joint word shingles are
    shared; ``component_id`` is the smallest id reachable over links, and only that
    document is ``kept``. Words are runs without ASCII white space, A-Z lower-cased; a
    text with fewer words than a shingle counts as one shingle.

    Null texts and texts without words have no shingles and stay alone. Rows without an
    id are left out; repeated ids count as one document whose rows share a component.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    profiles = docs.mapInArrow(_profiles(shingle_words),
                               "id long, n_shingles long, digest binary, signature binary").checkpoint()
    classes = profiles.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")).checkpoint()
    members = classes.select("id", "signature")
    search = members, docs, shingle_words, percent, miss

    banded = members.select("id", "signature").mapInArrow(_bands, "id long, bands array<long>").select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    banded = banded.join(shared, "band").checkpoint()
    pairs = banded.join(_hubs(banded, 0), "band").where("id <> hub")
    links = _links(pairs.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), *search)

    before, round_ = float("inf"), 1
    while True:
        open_ = _open_bands(banded, links)
        rows, left = open_.agg(F.count("*"), F.coalesce(F.sum(F.when(F.col("minor"), F.col("size"))), F.lit(0))).first()
        if left <= FULL * rows or 2 * left > before:
            break
        hubs = _hubs(open_, round_).join(open_.select("band", F.col("id").alias("hub"), F.col("component").alias("of")), ["band", "hub"])
        pairs = open_.where("minor").join(hubs, "band").where("component <> of")
        links = links.unionByName(_links(pairs.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), *search))
        before, round_ = left, round_ + 1
    links = links.unionByName(_compared_in_full(open_, *search)).checkpoint()

    repeated = profiles.groupBy("id").count().where("count > 1").select("id")
    same = (profiles.join(repeated, "id").select("id", "digest").distinct()
            .join(classes.select("digest", F.col("id").alias("first")), "digest").select(F.col("id").alias("a"), F.col("first").alias("b")))
    grouped = connected_components(links.unionByName(same)).withColumnRenamed("node", "id")
    classes = classes.join(grouped, "id", "left").select(
        "digest", "copies", F.coalesce("component", "id").alias("component_id")).checkpoint()
    columns = ["id", "n_shingles", "component_id"]
    alone = profiles.where("digest is null").join(grouped, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    return (join_classes(profiles.where("digest is not null").select("id", "n_shingles", "digest"), classes, "digest").select(columns)
            .unionByName(alone.select(columns)).withColumn("kept", F.col("id") == F.col("component_id")))


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, one row per document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle_words=2).withColumnRenamed("id", "doc_id")
