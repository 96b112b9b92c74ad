"""Byte-pair encoding and decoding of text columns, split at forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged, so a text may be
cut there and its fragments encoded on their own; the tokens of the whole text are the
fragments' tokens in a row. Fragments repeat a lot, and each is encoded once per worker
as long as it stays in a table of bounded size.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.hashing import list_column, text_buffer

REMEMBERED = 400_000  # fragments kept per worker; older ones are encoded again when they recur
ID_BYTES = 4

# The last byte but one of every white space character beyond ASCII.
WIDE_SPACE = np.zeros(256, dtype=bool)
WIDE_SPACE[[0xC2, 0x9A, 0x80, 0x81]] = True

# Pairs of letters that the split pattern keeps after an apostrophe, as in "we'll".
CONTRACTIONS = (b"ll", b"re", b"ve")


@lru_cache(1)
def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters for themselves, the other bytes in order from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _token_bytes(text: str) -> bytes:
    codes = byte_alphabet()
    return bytes(codes[c] for c in text) if all(c in codes for c in text) else text.encode()


@lru_cache(4)
def vocabulary(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token by id; ids without a token are empty."""
    spec = json.loads(tokenizer_json)
    tokens = {i: _token_bytes(t) for t, i in spec["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]


def forced_boundaries(tokenizer_json: str) -> np.ndarray:
    """Whether a text may be cut between two bytes, by 256 * first + second.

    The pair must occur inside no token. The split pattern, which runs before merging,
    must also see the same on both sides: so no cut follows white space, comes before a
    character beyond ASCII, touches an apostrophe or parts a contraction.
    """
    free = np.zeros((256, 256), dtype=bool)
    free[33:127, :128] = free[128:, :128] = True
    free[ord("'"), :] = free[:, ord("'")] = False
    for token in (*vocabulary(tokenizer_json), *CONTRACTIONS):
        pair = np.frombuffer(token, np.uint8)
        free[pair[:-1], pair[1:]] = False
    return free.ravel()


class Encoder:
    """Encodes texts by fragments and remembers the fragments' tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.free = forced_boundaries(tokenizer_json)
        self.sizes = np.array([len(t) for t in vocabulary(tokenizer_json)], dtype=np.int64)
        self.known: dict[bytes, bytes] = {}

    def boundaries(self, text: np.ndarray) -> np.ndarray:
        """Where the text may be cut."""
        cuts = np.flatnonzero(self.free[(text[:-1].astype(np.uint16) << 8) | text[1:]]) + 1
        wide = np.flatnonzero(text[cuts - 1] >= 128)
        return np.delete(cuts, wide[WIDE_SPACE[text[cuts[wide] - 2]]])

    def _learn(self, fragments: list[bytes]) -> None:
        """Encode new fragments in long runs, joined where the joint is a forced boundary
        too, and tell their tokens apart by length."""
        ends = np.cumsum([len(x) for x in fragments])
        free = np.isin(ends, self.boundaries(np.frombuffer(b"".join(fragments), np.uint8)))
        breaks = [0, *(np.flatnonzero(~free[:-1]) + 1).tolist(), len(fragments)]
        for first, last in zip(breaks, breaks[1:]):
            run = fragments[first:last]
            ids = np.array(self.tokenizer.encode(b"".join(run).decode(), add_special_tokens=False).ids, dtype="<i4")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(x) for x in run])) + 1
            self.known.update((x, ids[a:b].tobytes()) for x, a, b in zip(run, [0, *ends], ends))

    def __call__(self, text: np.ndarray) -> bytes:
        """Token ids of one UTF-8 text as little-endian 32-bit integers."""
        whole, cuts = text.tobytes(), self.boundaries(text).tolist()
        fragments = [whole[a:b] for a, b in zip([0, *cuts], [*cuts, len(whole)])]
        new = set(fragments).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = set(fragments)
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, fragments))


@lru_cache(2)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def bpe_encode(text: str | Column, tokenizer_file: str) -> Column:
    """Token ids (array<int>) of a text column, equal to those of the tokenizer named by
    ``tokenizer_file`` (byte-level BPE in the tokenizers library's format) without
    special tokens added. A null text has the tokens of an empty one: none."""
    spec = Path(tokenizer_file).read_text()

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        data, offsets = text_buffer(column)
        encoder = _encoder(spec)
        ids = [encoder(data[a:b]) if b > a else b"" for a, b in zip(offsets[:-1], offsets[1:])]
        counts = np.array([len(x) // ID_BYTES for x in ids], dtype=np.int64)
        return list_column(np.frombuffer(b"".join(ids), "<i4"), counts, pa.int32())

    return encode(text)


def bpe_decode(tokens: str | Column, tokenizer_file: str) -> Column:
    """The text of token ids, special tokens included. Bytes that are no valid UTF-8 read
    as replacement characters; unknown ids read as nothing, null as null."""
    spec = Path(tokenizer_file).read_text()

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        words = dict(enumerate(vocabulary(spec)))
        ids, offsets = column.flatten().fill_null(-1).to_numpy(), np.concatenate([[0], np.cumsum(
            column.value_lengths().fill_null(0).to_numpy())])
        texts = [b"".join([words.get(i, b"") for i in ids[a:b].tolist()]).decode(errors="replace")
                 for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return decode(tokens)


def token_round_trip(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they decode to."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = docs.select("doc_id", bpe_encode("text", path).alias("tokens"))
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe_decode("tokens", path), 256).alias("decoded_sha256"))
