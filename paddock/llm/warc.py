"""Web archives: one Zstandard frame for each record, behind a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; each WARC
record follows as its own frame, so a reader can start at any record. A page
whose payload another page also has is stored once; the others become revisit
records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import pieces
from paddock.scratch import ScratchTables

DICTIONARY_FRAME = 0x184D2A5D
SAMPLE_PAGES = 400
READ_BYTES = 1 << 20
RECORD_FIELDS = ("key long, record_type string, target_uri string, payload_digest string, payload_bytes long, "
                 "refers_to long, payload binary")


def record_id(key: int | None) -> str:
    """A page key as a record's URI: a custom UUID that carries the key's 64 bits."""
    bits = 0 if key is None else key & (1 << 64) - 1
    number = (0x70616765 << 96 | 8 << 76 | (key is None) << 75 | bits >> 62 << 64 | 2 << 62 | bits & (1 << 62) - 1)
    return f"<{uuid.UUID(int=number).urn}>"


def key_of(uri: str) -> int | None:
    """The page key that a record's URI carries."""
    number = uuid.UUID(uri.strip("<>")).int
    bits = (number >> 64 & 3) << 62 | number & (1 << 62) - 1
    return None if number >> 75 & 1 else bits - (bits >> 63 << 64)


def digest_of(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def write_record(key: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``original`` without the payload."""
    revisit = original is not None and original != key
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload)) + (b"" if revisit else payload)
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(key)),
               ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest_of(hashlib.sha1(payload).digest())}"),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if url:
        headers.append(("WARC-Target-URI", quote(url, safe="%:/?#[]@!$&'()*+,;=~")))
    if revisit:
        headers += [("WARC-Refers-To", record_id(original)),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, what: str) -> tuple[str, dict[str, str]]:
    first, *lines = data.decode().split("\r\n")
    fields = [line.partition(":") for line in lines]
    if not all(sign for _, sign, _ in fields):
        raise ValueError(f"{what}: a header line has no colon")
    return first, {name.lower(): value.strip() for name, _, value in fields}


def read_record(data: bytes) -> dict:
    """The fields of one record; raises ValueError if its headers, lengths or digest don't hold."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, fields = _headers(head, "record")
    if not gap or not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {data[:40]!r}")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record lacks {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not {size} bytes long")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_headers(http, fields["warc-record-id"])[1]["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    whole = fields["warc-type"] == "response"
    if whole and (len(payload) != length or digest_of(hashlib.sha1(payload).digest()) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length and digest")
    refers_to = fields.get("warc-refers-to")
    return {"key": key_of(fields["warc-record-id"]), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": length,
            "refers_to": key_of(refers_to) if refers_to else None, "payload": payload if whole else None}


def frames(stream, dictionary_frame: int = DICTIONARY_FRAME) -> Iterator[bytes]:
    """Each frame's content in turn, decoded with the dictionary of the leading skippable frame."""
    rest = stream.read(8)
    words = struct.unpack("<II", rest) if len(rest) == 8 else (0, 0)
    if words[0] == dictionary_frame:
        held = stream.read(words[1])
        if len(held) != words[1]:
            raise ValueError("the dictionary frame is cut short")
        reader, rest = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held)), b""
    else:
        reader = zstandard.ZstdDecompressor()
    while rest or (rest := stream.read(READ_BYTES)):
        frame, out = reader.decompressobj(), []
        while True:
            out.append(frame.decompress(rest))
            if frame.eof:
                break
            if not (rest := stream.read(READ_BYTES)):
                raise ValueError("the last frame is cut short")
        rest = frame.unused_data
        yield b"".join(out)


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on a bounded sample of payloads; empty if they are too few."""
    sample = [r.payload.encode() for r in pages.where(F.length("payload").between(1, 50_000))
              .select("payload").limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(32_768, sample).as_bytes() if len(sample) > 20 else b""
    except zstandard.ZstdError:  # the payloads have too little in common
        return b""


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html",
                   revisit_from: int = 0, written: datetime | None = None) -> DataFrame:
    """Write one archive per partition below ``folder``; returns their paths and record counts.

    ``folder`` must be open to every executor. Of the pages with equal bodies
    of at least ``revisit_from`` bytes, the one with the largest key is the
    response and the others revisit it. NULL bodies are empty; a row without a
    key can revisit but not be revisited; rows with equal keys and bodies are
    all responses. Each attempt of a task writes a file of its own, and only
    files of finished tasks are in the result.
    """
    spark, date = pages.sparkSession, f"{written or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                        F.coalesce(body, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = (rows.where(F.octet_length("payload") >= revisit_from).groupBy("digest")
             .agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    dictionary = _dictionary(rows)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        path = f"{path}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer, n, out = zstandard.ZstdCompressor(level=3, dict_data=shared), 0, None
        for batch in batches:
            for piece in pieces(batch):
                for row in piece.to_pylist():
                    if out is None:
                        store.create_dir(path.rpartition("/")[0])
                        out = store.open_output_stream(path)
                        if dictionary:
                            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    record = write_record(row["key"], row["url"], row["payload"].encode(), row["original"], date)
                    out.write(packer.compress(record))
                    n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    joined = rows.join(first, "digest", "left").select("key", "url", "payload", "original")
    return ScratchTables(spark, "archives").keep(joined.mapInArrow(write, "path string, records long"), "written")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives that ``write_archives`` listed, each validated.

    Revisits have no payload; their payload_bytes and digest are those of the
    payload they refer to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("key", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                with store.open_input_stream(path) as stream:
                    for frame in frames(stream):
                        held.append(read_record(frame))
                        size += len(frame)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(read, RECORD_FIELDS)
