"""Fill-in-the-middle training text by piece tables.

A document is never copied while it is rearranged: it is a list of descriptors over two
buffers that do not change, its own UTF-8 bytes and the sentinels. Cutting splits a
descriptor, an arrangement permutes descriptors, and the inverse permutation restores the
text. Only writing out and hashing read the bytes, descriptor by descriptor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.llm.hashing import row_groups, text_buffer

MARKS = (b"<P>", b"<M>", b"<S>")  # before the prefix, the middle and the suffix
SENTINELS = b"".join(MARKS)
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}  # sections (prefix, middle, suffix) as each form writes them
WRITTEN_AT_ONCE = 1 << 24  # bytes of text handed on together
COUNTED_AT_ONCE = 1 << 16


class Piece(NamedTuple):
    """A run of bytes of one buffer: 0 holds the text, 1 the sentinels."""
    buffer: int
    start: int
    end: int


def split(piece: Piece, cuts: Iterable[int]) -> list[Piece]:
    """The descriptors that a piece falls into when cut at the given places, in order."""
    edges = [piece.start, *cuts, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:])]


def arrange(sections: list[Piece], order: tuple[int, ...]) -> list[Piece]:
    """The sections in another order, each after its sentinel."""
    marks = split(Piece(1, 0, len(SENTINELS)), (3, 6))
    return [piece for k in order for piece in (marks[k], sections[k])]


def read(pieces: list[Piece], text: np.ndarray) -> Iterator[memoryview]:
    """The bytes of each descriptor, without copying them."""
    buffers = memoryview(text), memoryview(SENTINELS)
    return (buffers[p.buffer][p.start:p.end] for p in pieces)


def code_points(text: np.ndarray) -> np.ndarray:
    """Running number of code points at the end of each block of ``COUNTED_AT_ONCE`` bytes."""
    blocks = range(0, len(text), COUNTED_AT_ONCE)
    return np.cumsum([0, *(np.count_nonzero((text[i:i + COUNTED_AT_ONCE] & 0xC0) != 0x80) for i in blocks)])


def byte_offset(text: np.ndarray, counts: np.ndarray, n: int) -> int:
    """Where the first ``n`` code points end."""
    if n == counts[-1]:
        return len(text)
    block = int(np.searchsorted(counts, n, side="right")) - 1
    start = block * COUNTED_AT_ONCE
    begins = np.flatnonzero((text[start:start + COUNTED_AT_ONCE] & 0xC0) != 0x80)
    return start + int(begins[n - counts[block]])


def _draws(seed: int, doc_id: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def _rearranged(text: np.ndarray, doc_id: int | None, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple:
    """Length, form, prefix and middle length in code points, and the piece table of the output."""
    whole, counts = Piece(0, 0, len(text)), code_points(text)
    n, raw = int(counts[-1]), text.tobytes()
    if not n or doc_id is None or any(mark in raw for mark in MARKS):
        return n, "plain", None, None, [whole]
    one, two, plain, suffix_first = _draws(seed, doc_id)
    if plain % 100 >= 100 - plain_percent:
        return n, "plain", None, None, [whole]
    first, last = sorted((one % (n + 1), two % (n + 1)))
    form = "spm" if suffix_first % 100 < suffix_first_percent else "psm"
    sections = split(whole, (byte_offset(text, counts, first), byte_offset(text, counts, last)))
    return n, form, first, last - first, arrange(sections, ORDERS[form])


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: ``id, n, form, prefix_chars, middle_chars, output, output_sha256``.

    Each text of ``n`` code points is cut at two places that its id and ``seed`` choose. The
    ``output`` of form ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle; ``spm`` starts
    with the suffix: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle. Form ``plain`` leaves the text
    as it is: ``plain_percent`` of the documents, empty texts, texts that hold a sentinel
    themselves, and rows without an id. A null text reads as an empty one.

    Repeated rows are cut alike. Other columns of ``docs`` are ignored, whatever their names.
    """
    schema = ("id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            ids = batch.column("id").to_pylist()
            for start, end in row_groups(offsets, WRITTEN_AT_ONCE):
                rows = []
                for i in range(start, end):
                    text = data[offsets[i]:offsets[i + 1]]
                    *facts, pieces = _rearranged(text, ids[i], seed, plain_percent, suffix_first_percent)
                    digest = hashlib.sha256()
                    for part in read(pieces, text):
                        digest.update(part)
                    rows.append((ids[i], *facts, b"".join(read(pieces, text)), digest.hexdigest()))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                columns[5] = columns[5].cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(run, schema)


@F.arrow_udf(T.StringType())
def _restored(output: pa.Array, form: pa.Array) -> pa.Array:
    data, offsets = text_buffer(output)
    texts = []
    for a, b, kind in zip(offsets[:-1], offsets[1:], form.to_pylist()):
        text = data[a:b]
        pieces = [Piece(0, 0, len(text))]
        if kind in ORDERS:
            order, raw = ORDERS[kind], text.tobytes()
            starts = [raw.index(MARKS[k]) for k in order]
            written = [Piece(0, at + 3, end) for at, end in zip(starts, [*starts[1:], len(raw)])]
            pieces = [written[order.index(k)] for k in range(3)]
        texts.append(b"".join(read(pieces, text)))
    return pa.array(texts, pa.binary()).cast(pa.string())


def restored_text(output: str | Column, form: str | Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its ``output`` and ``form`` alone."""
    return _restored(output, form)


def middle_filling(spark, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the
    rearranged text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))
