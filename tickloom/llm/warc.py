"""Web archives (WARC 1.1) in Zstandard: written and read on executors.

An archive starts with its dictionary in a skippable frame; one frame per record follows.
Spark's text writer puts the frames into files on any storage it knows. Its line separator
is itself an empty skippable frame, so the files are plain Zstandard streams.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import checkpoint_root

DICTIONARY_FRAME, FRAME = 0x184D2A5D, b"\x28\xb5\x2f\xfd"
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES, SAMPLES, SAMPLE_BYTES = 32 << 10, 300, 4 << 20
SMALLEST_REVISIT = 1000  # bytes; shorter payloads are stored again rather than referred to
STEP = 1 << 16


def _record(kind: str, page: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or f'urn:page:{page}', safe=':/?#[]@!$&*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + payload
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _pack(date: str):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for x in batch.to_pylist():
                payload = x["payload"] if x["refers_to"] is None else b""
                yield _record("response" if x["refers_to"] is None else "revisit", x["id"], x["url"], payload,
                              len(x["payload"]), x["digest"], x["refers_to"], date)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, samples = records(batches), []
        for x in rest:
            samples.append(x)
            if len(samples) == SAMPLES or sum(map(len, samples[-1:])) + sum(map(len, samples[:-1])) > SAMPLE_BYTES:
                break
        if not samples:
            return
        frames: list[bytes] = []
        try:
            words = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
            frames.append(struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes())
        except zstandard.ZstdError:  # too few records to learn from
            words = None
        packer = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
        size = 0
        for x in chain(samples, rest):
            frames.append(packer.compress(x))
            size += len(frames[-1])
            if size > SAMPLE_BYTES:
                yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
                frames, size = [], 0
        yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
    return write


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page into archives in the new folder ``path``, one for each partition.

    Of pages with equal payloads of 1000 bytes or more, the one with the largest id is a
    response and the others are revisits that refer to it. A null payload is empty; pages
    without an id are left out; other columns are ignored.
    """
    payload = F.coalesce(F.col(f"`{payload_column}`").cast("binary"), F.lit(b""))
    pages = pages.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{url_column}`").alias("url"),
                         payload.alias("payload"), F.sha1(payload).alias("digest")).where("id is not null")
    large = F.octet_length("payload") >= SMALLEST_REVISIT
    latest = (pages.where(large).groupBy("digest").agg(F.max("id").alias("latest"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "latest"))
    pages = pages.join(latest, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("latest") != F.col("id"), F.col("latest")).alias("refers_to"))
    frames = pages.mapInArrow(_pack(date), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def frames_of(archive: bytes) -> Iterator[bytes]:
    """The decoded frames of an archive, read with the dictionary that it starts with."""
    view, at, words = memoryview(archive), 0, None
    while at < len(view):
        if view[at:at + 4] != FRAME:
            magic, size = struct.unpack_from("<II", view, at)
            if magic & 0xFFFFFFF0 != 0x184D2A50:
                raise ValueError(f"no frame at byte {at}")
            if magic == DICTIONARY_FRAME and at == 0:
                raw = bytes(view[8:8 + size])
                words = zstandard.ZstdCompressionDict(zstandard.decompress(raw) if raw[:4] == FRAME else raw)
            at += 8 + size
            continue
        reader, parts = zstandard.ZstdDecompressor(dict_data=words).decompressobj(), []
        while not reader.eof:
            if at >= len(view):
                raise ValueError("the last frame breaks off")
            step = view[at:at + STEP]
            parts.append(reader.decompress(step))
            at += len(step) - len(reader.unused_data)
        yield b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode(errors="replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def read_record(record: bytes) -> dict:
    """A record's fields, or under ``error`` what is wrong with its headers or lengths."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]
    if not head.startswith(b"WARC/1.") or not gap or missing:
        return {"error": f"bad record header {' '.join(missing)}".strip()}
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return {"error": "the record's length differs from its header"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size, digest = _headers(http).get("content-length", ""), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    out = {"type": fields["warc-type"], "record": fields["warc-record-id"].strip("<>"), "url": fields.get("warc-target-uri"),
           "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload": payload,
           "payload_bytes": int(size) if size.isdigit() else len(payload)}
    try:
        out["payload_digest"] = base64.b32decode(digest).hex()
    except ValueError:
        return {"error": "the payload digest is no SHA-1 in base 32"}
    if out["type"] == "response" and (len(payload) != out["payload_bytes"] or hashlib.sha1(payload).hexdigest() != out["payload_digest"]):
        return {"error": "the payload differs from its length or digest"}
    return out


FIELDS = {"type": pa.string(), "record": pa.string(), "url": pa.string(), "refers_to": pa.string(), "payload": pa.binary(),
          "payload_bytes": pa.int64(), "payload_digest": pa.string(), "error": pa.string()}


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({k: pa.array([r.get(k) for r in rows], t) for k, t in FIELDS.items()})

    for batch in batches:
        for archive in batch.column("content"):
            rows, size = [], 0
            try:
                for record in frames_of(archive.as_py()):
                    rows.append(read_record(record))
                    size += len(record)
                    if size > SAMPLE_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            except (ValueError, struct.error, zstandard.ZstdError) as broken:
                rows.append({"error": str(broken)})
            yield batch_of(rows)


def read_archives(spark, path: str) -> DataFrame:
    """One row per record of the archives in a folder: ``type, record, url, refers_to, payload,
    payload_bytes, payload_digest, error``. A record that breaks the format has only an
    ``error``; an archive that breaks off yields the records before."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_unpack, "type string, record string, url string, refers_to string, payload binary, "
                                     "payload_bytes long, payload_digest string, error string")


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold for each page."""
    path = f"{checkpoint_root(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, path).select(
        number("record").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"), "error")
