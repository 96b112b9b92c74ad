"""Rules on a text's words, lines and compressibility that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.hashing import RADIX, SPACE, U64, hashed_words, mix, text_buffer
from tickloom.operators.store import materialize

# Compressed size over size that prose keeps to, by the number of bytes up to which it
# holds. Short texts compress less. Below lies repetition, above it noise or encoded data.
WHOLE_BANDS = ((1 << 10, 0.30, 0.95), (1 << 12, 0.25, 0.85), (float("inf"), 0.20, 0.75))
# Chunk size and its band, by the number of bytes below which a text is cut so.
CHUNKS = ((1 << 13, 512, (0.30, 0.80)), (float("inf"), 4096, (0.20, 0.85)))
BAD_CHUNKS = 0.25  # share of a text in chunks outside the band that rejects it
LEVEL = 3
DOUBLINGS = "cast(floor(log2(n_bytes)) as int)"  # of the size, starting from one byte
MIN_TRUSTED = 30
SPREADS = 4.0

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def repeated_words(words: np.ndarray, window: int = 3) -> int:
    """Number of words that lie in windows found twice or more in the text."""
    if len(words) <= window:
        return 0
    h = words[:len(words) - window + 1].copy()
    for i in range(1, window):
        h = h * U64(RADIX) + words[i:len(words) - window + 1 + i]
    _, which, counts = np.unique(mix(h), return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(window):
        covered[again + i] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def compression(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float | None, float]:
    """Ratio of the whole text, and the share of its bytes in chunks that lie outside their band.

    The last chunk ends with the text and overlaps the one before, but counts only for the
    bytes that are its own. A text shorter than one chunk is judged as a whole alone."""
    if not text:
        return None, 0.0
    size, (low, high) = next((size, band) for limit, size, band in CHUNKS if len(text) < limit)
    bad = 0
    for end in range(size, len(text) + size, size) if len(text) >= size else ():
        own, end = size - max(0, end - len(text)), min(end, len(text))
        if not low <= len(packer.compress(text[end - size:end])) / size <= high:
            bad += own
    return len(packer.compress(text)) / len(text), bad / len(text)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        rows = []
        for i, words in enumerate(hashed_words(batch.column("text"), lower=False)):
            part = data[offsets[i]:offsets[i + 1]]
            text = part.tobytes()
            inside = np.count_nonzero(~SPACE[part] & ((part & 0xC0) != 0x80))
            rows.append((len(words), inside, np.count_nonzero(SYMBOLS[part]), repeated_lines(text),
                         repeated_words(words), len(text), *compression(text, packer)))
        columns = list(zip(*rows)) or [()] * 8
        kinds = [pa.int64()] * 6 + [pa.float64()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "ratio", "bad_chunks"])


def measure_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``id``, word and line statistics, size and compression."""
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).mapInArrow(
        _measure, f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "n_bytes long, ratio double, bad_chunks double")


def learn_bands(trusted: DataFrame) -> DataFrame:
    """How well measured texts that are known to be good compress, by length.

    One row for each doubling of the length, so never more than 63: a line through the ratios
    over the logarithm of the size, and their spread around it. Lengths of which fewer than
    ``MIN_TRUSTED`` texts are known get no row.
    """
    line = [F.expr(f"{f}(ratio, log2(n_bytes))").alias(f) for f in ("regr_slope", "regr_intercept", "regr_sxx", "regr_sxy", "regr_syy")]
    left = F.col("regr_syy") - F.coalesce(F.try_divide(F.col("regr_sxy") * F.col("regr_sxy"), F.col("regr_sxx")), F.lit(0.0))
    return (trusted.where(F.col("n_bytes") > 0).groupBy(F.expr(DOUBLINGS).alias("doublings")).agg(F.count("*").alias("n"), *line)
            .where(F.col("n") >= MIN_TRUSTED)
            .select("doublings", F.col("regr_slope").alias("slope"), F.col("regr_intercept").alias("start"),
                    F.sqrt(F.greatest(left, F.lit(0.0)) / F.col("n")).alias("spread")))


def judge_measured(measured: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured texts.

    ``base_failed`` marks texts of fewer than 50 words, and those of which more than half
    the words lie in repeated three-word windows. ``kept`` also asks that the compression
    ratio of the whole text lies in the band for its length, and that at most a quarter of
    it lies in chunks that leave theirs. With ``bands`` (see :func:`learn_bands`) the ratio
    must also lie within ``SPREADS`` times the spread of good texts of its length.
    """
    in_band = F.lit(False)
    for limit, low, high in reversed(WHOLE_BANDS):
        in_band = F.when(F.col("n_bytes") <= limit, F.col("ratio").between(low, high)).otherwise(in_band)
    columns = measured.columns
    if bands is not None:
        measured = measured.withColumn("doublings", F.expr(DOUBLINGS)).join(F.broadcast(bands), "doublings", "left")
        usual = F.col("start") + F.col("slope") * F.log2("n_bytes")
        in_band = in_band & F.coalesce(F.abs(F.col("ratio") - usual) <= SPREADS * F.col("spread"), F.lit(True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~failed & F.coalesce(in_band, F.lit(False)) & (F.col("bad_chunks") <= BAD_CHUNKS)
    return measured.select(*columns, failed.alias("base_failed"), kept.alias("kept"))


def judge_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics and verdict for each row of ``docs``, by the bands that hold for any prose.

    Null texts read as empty and fail. Null and repeated ids are passed on; other columns are
    ignored, whatever their names.
    """
    return judge_measured(measure_text(docs, id_column, text_column))


def text_quality(spark, data_dir: str) -> DataFrame:
    """Statistics and verdict of the text rules for each document.

    The bands for compression are learned from all documents labelled good that pass the other rules.
    Texts are measured once; what is stored in between are the numbers alone.
    """
    measured = materialize(measure_text(spark.read.parquet(f"{data_dir}/documents.parquet")))
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select(F.col("doc_id").alias("id"))
    bands = learn_bands(judge_measured(measured).where("kept").join(good, "id", "left_semi"))
    return judge_measured(measured, bands).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks")
