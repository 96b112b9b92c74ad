"""Quality of documents by perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of four-byte sequences. Documents
are dealt into blocks of bounded size. Each block sends its distinct sequences, with their
counts in trusted documents, to shards by sequence; the shards add up the counts of the
whole corpus, and join the resulting probabilities with what each block asked for. A
document counts in one of two folds and is scored by the model of the other one, so no
document, trusted or not, is judged by a model that has read it.

A few bad words in a fluent text hardly change its perplexity, so the text's least likely
short window is judged as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.hashing import PIECE, list_column, row_groups, text_buffer
from tickloom.llm.repeated_passages import BLOCK_BYTES, next_prime

ORDER = 4
EDGE = 0xFF  # stands before the text; no UTF-8 text holds it
QUANTILE = 0.995
WINDOW = 5  # bytes
MIN_BLOCKS = 12
SPREAD = 0x9E37  # spreads sequences over parts


def _sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, it and the three before it as one number."""
    wide = data.astype(np.uint32)
    out = wide.copy()
    for back in range(1, ORDER):
        before = np.full(len(wide), EDGE, dtype=np.uint32)
        before[back:] = wide[:-back]
        early = (offsets[:-1, None] + np.arange(back)[None, :])
        before[early[early < offsets[1:, None]]] = EDGE
        out |= before << np.uint32(8 * back)
    return out


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """First row, row offsets and sequences, piece by piece; long texts come alone."""
    for low, high in row_groups(offsets, 4 * PIECE):
        a, b = offsets[low], offsets[high]
        if b > a:
            yield low, offsets[low:high + 1] - a, _sequences(data[a:b], offsets[low:high + 1] - a)


def _fold(ids: np.ndarray) -> np.ndarray:
    return (ids // 7) & 1


def _ask(parts: int):
    """The distinct sequences of a block by fold, each with its count in trusted documents."""
    def read(docs: pa.Table, trusted: pa.Table) -> pa.Table:
        ids, (data, offsets) = docs.column("id").to_numpy(), text_buffer(docs.column("text"))
        trust, fold = np.isin(ids, trusted.column("id").to_numpy()), _fold(ids)
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for low, rows, sequences in _pieces(data, offsets):
            sizes = np.diff(rows)
            of = slice(low, low + len(sizes))
            keys = (np.repeat(fold[of] * 2 + trust[of], sizes).astype(np.int64) << 32) | sequences
            found.append(np.unique(keys, return_counts=True))
        keys, counts = (np.concatenate(x) for x in zip(*found))
        counts = np.where(keys >> 32 & 1, counts, 0)
        keys = (keys >> 33 << 32) | (keys & 0xFFFFFFFF)
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts, len(keys)).astype(np.int64)
        sequences, fold = keys & 0xFFFFFFFF, keys >> 32
        part = sequences * SPREAD % parts * 2 + fold  # a part holds sequences of one fold
        order = np.argsort(part, kind="stable")
        part, sizes = np.unique(part, return_counts=True)
        block = docs.column("block")[0].as_py() if len(docs) else 0
        return pa.table({"part": part, "block": np.full(len(part), block, dtype=np.int64),
                         "sequences": list_column(sequences[order].astype(np.uint32).view(np.int32), sizes, pa.int32()),
                         "counts": list_column(counts[order], sizes, pa.int32())})
    return read


def _flat(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(c.flatten().to_numpy().view(kind) for c in table.column(name).chunks)])


def _add_up(table: pa.Table) -> pa.Table:
    """Total count of each sequence of one part."""
    sequences, inverse = np.unique(_flat(table, "sequences", np.uint32), return_inverse=True)
    counts = np.bincount(inverse, _flat(table, "counts", np.int32), len(sequences)).astype(np.int64)
    fold = table.column("part")[0].as_py() & 1 if len(table) else 0
    return pa.table({"fold": np.full(len(sequences), fold, dtype=np.int64), "sequence": sequences.astype(np.int64), "seen": counts})


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """The log-probabilities that each block asked for."""
    known = model.column("sequence").to_numpy()
    order = np.argsort(known)
    known, logs = known[order], model.column("log_probability").to_numpy()[order]
    at = np.searchsorted(known, _flat(asked, "sequences", np.uint32))
    sizes = pc.list_value_length(asked.column("sequences")).to_numpy()
    return pa.table({"block": asked.column("block"), "fold": pc.bit_wise_and(asked.column("part"), 1),
                     "sequences": asked.column("sequences"), "logs": list_column(logs[at].astype(np.float32), sizes, pa.float32())})


def least_likely_windows(sums: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The lowest mean of ``WINDOW`` neighbouring values in each row; shorter rows count whole.

    ``sums`` are running sums, from 0, of values that are not positive."""
    lengths = np.diff(rows)
    lowest = (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(lengths, 1)
    long = lengths >= WINDOW
    if long.any():
        windows = np.zeros(len(sums) - 1)
        windows[:len(sums) - WINDOW] = sums[WINDOW:] - sums[:-WINDOW]
        late = rows[1:, None] - np.arange(1, WINDOW)[None, :]
        windows[late[late >= rows[:-1, None]]] = 0  # these reach into the next row
        lowest[long] = np.minimum.reduceat(windows, rows[:-1][long]) / WINDOW
    return lowest


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Length, perplexity and that of the worst window of each document of a block. The
    log-probabilities stand in one table per fold, whose rows are first halves of sequences
    and whose columns second ones."""
    ids, (data, offsets) = docs.column("id").to_numpy(), text_buffer(docs.column("text"))
    keys, logs = _flat(answers, "sequences", np.uint32).astype(np.int64), _flat(answers, "logs", np.float32)
    folds = np.repeat(answers.column("fold").to_numpy(), pc.list_value_length(answers.column("sequences")).to_numpy())
    halves = [np.zeros(1 << 16, dtype=np.int64) for _ in range(2)]
    sizes = []
    for half, shift in zip(halves, (16, 0)):
        present = np.unique(keys >> shift & 0xFFFF)
        half[present] = np.arange(len(present))
        sizes.append(len(present))
    table = np.zeros((2, *sizes), dtype=np.float32)
    table[folds, halves[0][keys >> 16], halves[1][keys & 0xFFFF]] = logs
    table, fold, total, lowest = table.ravel(), _fold(ids), np.zeros(len(ids)), np.zeros(len(ids))
    for low, rows, sequences in _pieces(data, offsets):
        lengths = np.diff(rows)
        of = np.repeat(fold[low:low + len(lengths)], lengths)
        at = (of * sizes[0] + halves[0][sequences >> 16]) * sizes[1] + halves[1][sequences & 0xFFFF]
        sums = np.concatenate([[0.0], np.cumsum(table[at], dtype=np.float64)])
        total[low:low + len(lengths)] = sums[rows[1:]] - sums[rows[:-1]]
        lowest[low:low + len(lengths)] = least_likely_windows(sums, rows)
    lengths = np.diff(offsets)
    perplexity = np.exp(-total / np.maximum(lengths, 1))
    return pa.table({"id": ids, "language": docs.column("language"), "n_bytes": lengths, "perplexity": pa.array(perplexity, mask=lengths == 0),
                     "worst": pa.array(np.exp(-lowest), mask=lengths == 0)})


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Adds ``log_probability`` of the last byte of each sequence after the bytes before it.

    ``counts`` has one row per ``fold`` and ``sequence`` (``order`` bytes as one number) with
    ``seen``, its count in trusted text, which is 0 for sequences that only have to be
    scored. A fold's sequences are scored by the counts of the other fold. Counts of shorter
    sequences are numbers of distinct bytes before them; discounts for counts of one, two,
    and three or more come from the numbers of sequences seen up to four times.
    """
    both = counts.groupBy("sequence").agg(*(F.sum(F.when(F.col("fold") == 1 - f, F.col("seen"))).alias(f"seen{f}") for f in (0, 1)))
    level = both.select("sequence", F.explode(F.array(*(F.struct(
        F.lit(f).alias("fold"), F.coalesce(f"seen{f}", F.lit(0)).alias("seen")) for f in (0, 1)))).alias("x"))
    level = level.select(F.col("x.fold").cast("long").alias("fold"), "sequence", "x.seen")
    levels = [level]
    for n in range(order - 1, 0, -1):
        suffix = F.col("sequence").bitwiseAND((1 << 8 * n) - 1)
        levels.append(levels[-1].groupBy("fold", suffix.alias("sequence")).agg(F.count_if(F.col("seen") > 0).alias("seen")))
    lower = None
    for n, level in enumerate(reversed(levels), start=1):
        n1, n2, n3, n4 = (F.count_if(F.col("seen") == k) for k in (1, 2, 3, 4))
        y = F.try_divide(n1, n1 + 2 * n2)
        cuts = [F.coalesce(k - (k + 1) * y * F.try_divide(b, a), F.lit(0.5 * k)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        cuts = level.groupBy("fold").agg(*(F.greatest(F.lit(0.1 * k), F.least(F.lit(0.95 * k), c)).alias(f"d{k}")
                                           for k, c in enumerate(cuts, start=1)))
        cut = F.when(F.col("seen") == 0, 0.0).when(F.col("seen") == 1, F.col("d1")).when(F.col("seen") == 2, F.col("d2")).otherwise(F.col("d3"))
        level = (level.join(F.broadcast(cuts), "fold")  # two rows
                 .select("fold", "sequence", "seen", cut.alias("cut"), F.shiftright("sequence", 8).alias("context")))
        after = Window.partitionBy("fold", "context")  # 256 rows at most
        level = level.withColumn("total", F.nullif(F.sum("seen").over(after), F.lit(0))).withColumn("held", F.sum("cut").over(after))
        if lower is None:
            rest = F.lit(1 / 256)
        else:
            level = level.withColumn("suffix", F.col("sequence").bitwiseAND((1 << 8 * (n - 1)) - 1)).join(
                lower.select("fold", F.col("sequence").alias("suffix"), F.col("p").alias("rest")), ["fold", "suffix"])
            rest = F.col("rest")
        own = F.coalesce((F.col("seen") - F.col("cut")) / F.col("total"), F.lit(0.0))
        lower = level.select("fold", "sequence", (own + F.coalesce(F.col("held") / F.col("total"), F.lit(1.0)) * rest).alias("p"))
    return lower.select("fold", "sequence", F.ln("p").alias("log_probability"))


def judge_quality(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """One row per document: ``id, language, n_bytes, perplexity, limit, worst, worst_limit, kept``.

    ``trusted`` holds the ids of documents whose text is known to be good, in a column named
    like ``id_column``. ``limit`` is the given quantile of the perplexities of trusted
    documents of the same language, or of all of them where a language, or null, has none.
    ``worst`` is the perplexity of the document's least likely window of a few bytes, and
    ``worst_limit`` the same quantile of it. Documents up to both limits are kept.

    Null and empty texts have no perplexity and are not kept. Without any trusted document
    there is no limit, and every text with words in it is kept. Rows without an id are left
    out; rows that repeat an id are judged one by one. Other columns are ignored.
    """
    docs = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"),
                       F.col(f"`{language_column}`").cast("string").alias("language")).where("id is not null")
    trusted = trusted.select(F.col(f"`{id_column}`").cast("long").alias("id")).where("id is not null").distinct()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = next_prime(max(MIN_BLOCKS, size // BLOCK_BYTES))
    parts = next_prime(max(MIN_BLOCKS, blocks // 4))
    block = F.pmod("id", F.lit(blocks)).alias("block")
    texts = docs.select("id", "language", "text", block).groupBy("block")

    # One plan up to the scores, so that both readers of the texts, and both readers of what
    # the blocks ask for, share one shuffle each.
    asked = texts.cogroup(trusted.select("id", block).groupBy("block")).applyInArrow(
        _ask(parts), "part long, block long, sequences array<int>, counts array<int>").groupBy("part")
    counts = asked.applyInArrow(_add_up, "fold long, sequence long, seen long")
    model = kneser_ney(counts).withColumn("part", F.col("sequence") * SPREAD % parts * 2 + F.col("fold"))
    answers = asked.cogroup(model.groupBy("part")).applyInArrow(
        _answer, "block long, fold long, sequences array<int>, logs array<float>")
    scores = texts.cogroup(answers.groupBy("block")).applyInArrow(
        _score, "id long, language string, n_bytes long, perplexity double, worst double").checkpoint()

    known = scores.join(trusted, "id", "left_semi").where("perplexity is not null")
    limits, overall = (known.groupBy(*by).agg(*(F.percentile_approx(x, quantile, 100_000).alias(f"{name}_{x}")
                                                for x in ("perplexity", "worst"))) for name, by in (("own", ["language"]), ("overall", [])))
    limit, worst_limit = (F.coalesce(f"own_{x}", f"overall_{x}") for x in ("perplexity", "worst"))
    within = [F.col(x) <= F.coalesce(y, F.lit(float("inf"))) for x, y in (("perplexity", limit), ("worst", worst_limit))]
    return (scores.join(limits, "language", "left").join(F.broadcast(overall))  # one row
            .select("id", "language", "n_bytes", "perplexity", limit.alias("limit"), "worst", worst_limit.alias("worst_limit"),
                    F.coalesce(within[0] & within[1], F.lit(False)).alias("kept")))


def trusted_documents(spark, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Perplexity of each document, as a whole and at its worst, and whether it stays within its language's limits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_quality(docs, trusted_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
