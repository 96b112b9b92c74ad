"""Connected components of a link table by alternating star contractions, and joins with classes of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import checkpoint_root, new_work_dir


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them: the larger ones when links
    are read both ways, else the smaller ones and the node itself."""
    sides = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        sides = sides.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = sides.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    tied = sides.join(least, "node")
    if both_ways:
        tied = tied.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("root").alias("b"))
    else:
        tied = tied.select(F.explode(F.array("other", "node")).alias("a"), F.col("root").alias("b"))
    return tied.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``links`` (long columns ``a, b``).

    ``component`` is the smallest node reachable. Each step moves links closer to
    that node and is written to the shared checkpoint folder, so a lost executor
    costs one step at most. Steps end when the links no longer change; their
    number grows with the logarithm of the longest chain.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        links = _contract(_contract(links, True), False).checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def join_classes(rows: DataFrame, classes: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with the one row of their class, whose ``copies`` counts its rows.

    A class may hold a third of all rows. Those that hold more than a thousandth, fewer than a
    thousand by their count, are broadcast; the others are shuffled by key.
    """
    total = classes.agg(F.sum("copies")).first()[0] or 0
    large = F.col("copies") * 1000 > total
    most = F.broadcast(classes.where(large))
    return rows.join(most, key).unionByName(
        rows.join(most.select(key), key, "left_anti").join(classes.where(~large), key))


def written(rows: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back, so that their true size is known."""
    path = f"{new_work_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows ``a`` and ``b``, numbered as in ``roots``, the same, smallest root."""
    while len(a):
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above
