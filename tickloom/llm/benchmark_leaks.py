"""Benchmark passages inside training documents, found by winnowing.

Both sides are read as word sequences. Of the k-word hashes in every sliding window only
the smallest is a fingerprint, which guarantees that a shared passage as long as the
window shares a fingerprint. Documents meet the benchmark on fingerprints alone; around
each hit the words themselves are compared. All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import checkpoint_root

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 13  # words that make a passage; a shorter item is one passage
GRAM = 6  # words hashed together
BROADCAST_ROWS = 1_000_000  # fingerprints sent to every executor at most: 16 MB


def words_of(text: str | Column) -> Column:
    """The words of a text: runs of a-z, digits and characters beyond ASCII, A-Z lower-cased."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _over_neighbours(rows: DataFrame, column: str, length: int, join) -> DataFrame:
    """Replaces each element of an array by one value for it and the ``length`` - 1 after it.

    Neighbours are joined pairwise over doubling distances. The last elements cover fewer
    neighbours, which only adds values. Every step reads the column twice, so that Spark
    keeps the steps apart instead of nesting one inside the other.
    """
    span = 1
    while span < length:
        step = min(span, length - span)
        rows = rows.withColumn(column, F.zip_with(column, F.slice(column, step + 1, F.size(column)), join))
        span += step
    return rows


def _each(values: Column, name: str) -> Column:
    """A row per value, or one null. A plain ``explode`` would first filter out empty arrays
    and compute the whole array for that once more, inner arrays once per element."""
    return F.explode_outer(values).alias(name)


def _grams(rows: DataFrame, gram: int) -> DataFrame:
    """Adds ``grams``: the hash of every ``gram`` neighbouring words."""
    return _over_neighbours(rows.withColumn("grams", F.transform("words", lambda w: F.xxhash64(w))), "grams", gram,
                            lambda a, b: F.xxhash64(a, b))


def _fingerprints(rows: DataFrame, span: int) -> DataFrame:
    """``id, n_words, prints``: the fingerprints that guarantee a hit for every shared span of words."""
    gram = min(GRAM, span)
    least = _over_neighbours(_grams(rows, gram), "grams", span - gram + 1, lambda a, b: F.least(a, b))
    return least.select("id", F.size("words").cast("long").alias("n_words"), F.array_distinct("grams").alias("prints"))


def _occurrences(docs: DataFrame, prints: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """``id, start, length, items``: the item windows of at least ``span`` words in each document."""
    known = _fingerprints(items.withColumnRenamed("item", "id"), span)
    known = known.select(F.explode("prints").alias("print")).distinct().checkpoint()
    known = F.broadcast(known) if known.count() <= BROADCAST_ROWS else known
    hits = (prints.select("id", _each("prints", "print")).where("print is not null")
            .join(known, "print", "left_semi").groupBy("id").agg(F.collect_set("print").alias("prints")))
    windows = items.select(F.col("item"), F.least(F.size("words"), F.lit(WINDOW)).alias("length"), "words")
    windows = (windows.select("item", "length", _each(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
        lambda i: F.array_join(F.slice("words", i, F.col("length")), " ")), "passage"))
        .groupBy("length", "passage").agg(F.collect_set("item").alias("items")).checkpoint())
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most WINDOW numbers

    near = _grams(docs.join(hits, "id").select("id", "prints", words_of("text").alias("words")), min(GRAM, span))
    at = F.filter(F.sequence(F.lit(1), F.size("grams")), lambda i: F.array_contains("prints", F.get("grams", i - 1)))
    near = near.select("id", "words", at.alias("at"))
    found = None
    for length in lengths:
        first = F.array_distinct(F.flatten(F.transform("at", lambda i: F.sequence(i - length + min(GRAM, span), i))))
        first = F.filter(first, lambda s: (s >= 1) & (s <= F.size("words") - length + 1))
        part = near.select("id", _each(F.transform(first, lambda s: F.struct(
            s.alias("start"), F.array_join(F.slice("words", s, length), " ").alias("passage"))), "w"))
        part = part.select("id", "w.start", F.lit(length).alias("length"), "w.passage")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.select("id", F.lit(0).alias("start"), F.lit(0).alias("length"),
                           F.array().cast("array<string>").alias("items")).limit(0)
    return found.join(windows, ["length", "passage"]).select("id", "start", "length", "items")


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``id, n_words, n_hit, items, spans, contaminated``.

    A word is hit when it lies in a run of 13 words that some item holds too; an item of
    fewer words counts whole. ``items`` lists the ids, as strings, of items with such runs,
    ``spans`` the joined runs as first word and word after the last, counted from 0. A
    document is contaminated when a twentieth of its words or more are hit.

    Null texts have no words and no hits. Documents without an id are never hit; rows that
    repeat an id share their findings. Items without an id hit words but are not listed.
    Other columns are ignored, whatever their names.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    items = (items.select(F.col(f"`{item_column}`").cast("string").alias("item"), words_of(f"`{item_text}`").alias("words"))
             .where(F.size("words") > 0).checkpoint())
    shortest = items.where(F.size("words") < WINDOW).agg(F.min(F.size("words"))).first()[0]
    words = docs.select("id", words_of("text").alias("words"))
    prints = _fingerprints(words, WINDOW).checkpoint()
    found = _occurrences(docs, prints, items.where(F.size("words") >= WINDOW), WINDOW)
    if shortest:
        found = found.unionByName(_occurrences(
            docs, _fingerprints(words, shortest), items.where(F.size("words") < WINDOW), shortest))
    found = found.checkpoint()

    listed = found.select("id", F.explode("items").alias("item")).groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    runs = found.select("id", (F.col("start") - 1).alias("start"), (F.col("start") - 1 + F.col("length")).alias("end"))
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    through = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    spans = (runs.withColumn("opens", opens).withColumn("run", F.sum("opens").over(through))
             .groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("id").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                                F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (prints.select("id", "n_words")
            .join(spans.join(listed, "id", "left"), "id", "left")
            .select("id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated")))


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """How many words of each document benchmark items hold too, and which items."""
    leaks = benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return leaks.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
