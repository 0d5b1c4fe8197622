"""WARC archives written and read by an index.

Each task writes its records, one gzip member each, to archive files of its own in
the shared folder, and returns one index row per record (file, offset, length,
URL, digest). Only the stored index says which files count, so the files of a
task that was lost and run again are never read. A reader takes any selection of
index rows, sorts it by file and offset, and joins neighbouring ranges into one read.

Of records with equal payloads of at least `min_revisit_bytes`, the one with the
largest key holds the payload and the others are revisits that refer to it.

Defined results: a NULL payload is an empty one; a NULL URL is left out of the
header; rows repeated with one key keep their payload each; a NULL key is allowed
and comes back as NULL. Line breaks and other control characters in a URL are
percent-encoded.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galphot.session import ship_package

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 1 << 30
#: Ranges closer than this are read at once, up to MAX_READ_BYTES.
MAX_GAP_BYTES, MAX_READ_BYTES = 1 << 16, 8 << 20
READ_TASK_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

INDEX_SCHEMA = "key bigint, url string, record_type string, digest string, file string, offset bigint, length bigint"
RECORD_SCHEMA = "key bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
_KEYED = 0x8000 << 48  # marks record ids that hold a key


def record_id(key: int | None) -> str:
    """A URN that holds the key, or a random one for NULL."""
    if key is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    return f"<urn:uuid:{uuid.UUID(int=(_KEYED << 64) | (key & 0xFFFFFFFFFFFFFFFF))}>"


def key_of(record: str | None) -> int | None:
    if record is None:
        return None
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    if number >> 64 != _KEYED:
        return None
    low = number & 0xFFFFFFFFFFFFFFFF
    return low - (1 << 64) if low >> 63 else low


def format_record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as an uncompressed byte string. `digest`: the payload's SHA-1 in hex."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(key)}", f"WARC-Date: {date}",
        *([] if url is None else [f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: quote(m[0]), url)}"]),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    return "\r\n".join(head).encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int | None, str, int | None, int, str, bytes | None]:
    """(key, record type, refers to, payload bytes, payload digest, payload or None) of
    one uncompressed record; the digest of a response is taken from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    key, kind = key_of(fields["WARC-Record-ID"]), fields["WARC-Type"]
    if kind == "revisit":
        return key, kind, key_of(fields["WARC-Refers-To"]), size, stated, None
    found = hashlib.sha1(payload).hexdigest()
    if found != stated or len(payload) != size:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged: its payload doesn't match its digest")
    return key, kind, None, size, found, payload


def mark_revisits(pages: DataFrame, key: str, url: str, payload: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(key, url, payload, digest, refers_to): refers_to is the key of the record that
    holds the payload, NULL if this one does."""
    rows = pages.select(
        F.col(key).cast("bigint").alias("key"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    held = rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("key").alias("holder"), F.count("*").alias("n")).filter("n > 1 AND holder IS NOT NULL").drop("n")
    return rows.join(held, "digest", "left").select(
        "key", "url", "payload", "digest", F.when(~F.col("key").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))


def write_archives(records: DataFrame, path: str, date: str) -> DataFrame:
    """Write `records` (as mark_revisits returns them) below `path`; returns the stored index."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        store.create_dir(f"{root}/archives", recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or at >= MAX_FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
                    member = packer.compress(format_record(row["key"], row["url"], row["payload"].encode("utf-8", "replace"), row["digest"], row["refers_to"], date)) + packer.flush()
                    out.write(member)
                    index.append({"key": row["key"], "url": row["url"], "record_type": "response" if row["refers_to"] is None else "revisit",
                                  "digest": row["digest"], "file": name, "offset": at, "length": len(member)})
                    at += len(member)
                yield pa.RecordBatch.from_pylist(index, schema=pa.schema([
                    ("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("digest", pa.string()),
                    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        finally:
            if out is not None:
                out.close()

    spark = records.sparkSession
    ship_package(spark)
    records.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The records that the rows of `index` name (see RECORD_SCHEMA), payloads included."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            rows = list(zip(batch["file"], batch["offset"], batch["length"]))
            i = 0
            while i < len(rows):
                name, start, size = rows[i]
                end, j = start + size, i + 1
                while j < len(rows) and rows[j][0] == name and rows[j][1] <= end + MAX_GAP_BYTES and rows[j][1] + rows[j][2] - start <= MAX_READ_BYTES:
                    end = max(end, rows[j][1] + rows[j][2])
                    j += 1
                with store.open_input_file(f"{root}/{name}") as f:
                    data = f.read_at(int(end - start), int(start))
                found = [parse_record(zlib.decompress(data[at - start:at - start + n], 31)) for _, at, n in rows[i:j]]
                yield pd.DataFrame(found, columns=["key", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]).astype(
                    {"key": "Int64", "refers_to": "Int64"})
                i = j

    ship_package(index.sparkSession)
    # Index rows are tiny: tasks follow the bytes that they stand for.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // READ_TASK_BYTES))
    ranges = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return ranges.sortWithinPartitions("file", "offset").mapInPandas(read, RECORD_SCHEMA)
