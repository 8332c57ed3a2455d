"""Web archives (WARC 1.1) written in sorted shards and read back.

Pages are dealt into ranges of their id, sorted, and written as one compressed
member each; a shard starts a new file when the current one reaches
``FILE_BYTES``.  Names, record ids, headers and digests depend on the data alone,
so a repeated task writes the same bytes.  Each file is written under a temporary
name and renamed when complete; a manifest, committed last, names the files that
count.  Of equal payloads of at least ``REVISIT_BYTES`` only that with the largest
id is stored, and the others are revisit records that refer to it.

Defined results for odd input: a null payload counts as empty; a null address gives
a record without target; rows without an id go to the first shard and are never
referred to; rows that repeat an id are all written.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import read_table
from shoptrail.session import work_folder

REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
SHARD_BYTES = 64 << 20
RECORD_DATE = "2000-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit (``refers_to`` given) has no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": url and "".join(c if c.isprintable() and c != " " else "%{:02X}".format(ord(c)) for c in url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": _digest(block),
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to, digest),
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _ShardFile:
    """A file under a temporary name until :meth:`commit`."""

    def __init__(self, store: fs.FileSystem, folder: str, shard: int, place: int):
        self.store, self.name = store, f"shard-{shard:06d}-{place:04d}.warc.gz"
        self.path, self.temporary = f"{folder}/{self.name}", f"{folder}/.{self.name}.{uuid.uuid4().hex}"
        self.out, self.records, self.size = store.open_output_stream(self.temporary, compression=None), 0, 0

    def add(self, record: bytes) -> None:
        self.out.write(record)
        self.records, self.size = self.records + 1, self.size + len(record)

    def commit(self) -> tuple[str, int, int]:
        self.out.close()
        if self.store.get_file_info(self.path).type == fs.FileType.NotFound:
            self.store.move(self.temporary, self.path)
        else:  # an earlier attempt of this task wrote the same bytes
            self.store.delete_file(self.temporary)
        return self.name, self.records, self.size


def _write_shards(folder_uri: str, file_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write sorted rows; a row without payload says what the rows of the same id after it refer to."""
    store, folder = fs.FileSystem.from_uri(folder_uri)
    current, shard, place, done, refers = None, None, 0, [], {}
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name][k].as_py() for name in ("shard", "page_id", "url", "payload", "size", "digest", "refers_to")}
            if row["refers_to"] is not None:
                if refers.get("page_id") != row["page_id"]:
                    refers = {"page_id": row["page_id"]}
                refers[row["digest"]] = row["refers_to"]
                continue
            if current and (row["shard"] != shard or current.size >= file_bytes):
                done.append(current.commit())
                place, current = place + 1 if row["shard"] == shard else 0, None
            if current is None:
                shard, current = row["shard"], _ShardFile(store, folder, row["shard"], place)
            target = refers.get(row["digest"]) if refers.get("page_id") == row["page_id"] else None
            current.add(encode_record(row["page_id"], row["url"], row["payload"], row["size"], row["digest"], target))
    if current:
        done.append(current.commit())
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["file", "records", "bytes"])


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as archives below ``folder``; returns the manifest."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    total = rows.agg(F.min("page_id").alias("low"), F.max("page_id").alias("high"), F.sum("size").alias("size")).first()
    shards = max(1, -(-(total["size"] or 0) // shard_bytes))
    low, width = total["low"] or 0, -(-((total["high"] or 0) - (total["low"] or 0) + 1) // shards)
    shard = F.coalesce(F.floor((F.col("page_id") - low) / width), F.lit(0)).cast("int")

    large = rows.where(F.col("size") >= REVISIT_BYTES).select("page_id", "size", "digest")
    stored = large.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = large.join(stored.hint("merge"), ["digest", "size"]).where("page_id < refers_to")
    notes = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "size", "digest", "refers_to").distinct()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/archives")
    (
        rows.withColumn("refers_to", F.lit(None).cast("long")).unionAll(notes).withColumn("shard", shard)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "page_id", F.col("refers_to").isNull(), "digest")
        .mapInArrow(partial(_write_shards, f"{folder}/archives", file_bytes), "file string, records long, bytes long")
        .write.parquet(f"{folder}/manifest")
    )
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def decode_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive; payload digests are computed anew where the payload is stored."""
    with gzip.GzipFile(fileobj=stream) as f:
        while line := f.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not a record start: {line[:40]!r}")
            fields = {}
            while (line := f.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                fields[name] = value
            block = f.read(int(fields["Content-Length"]))
            f.read(4)
            head, _, payload = block.partition(b"\r\n\r\n")
            stored = fields["WARC-Type"] == "response"
            size = len(payload) if stored else int(head.rpartition(b"Content-Length: ")[2])
            digest = hashlib.sha1(payload).digest() if stored else base64.b32decode(fields["WARC-Payload-Digest"][5:])
            if _digest(block) != fields["WARC-Block-Digest"]:
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
            page_id, refers_to = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
            yield {
                "page_id": page_id and int(page_id), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest.hex(),
                "record_type": fields["WARC-Type"], "refers_to": refers_to and int(refers_to), "payload": payload.decode("utf-8") if stored else None,
            }


def _read_files(folder_uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, folder = fs.FileSystem.from_uri(folder_uri)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])
    for batch in batches:
        for name in batch["file"].to_pylist():
            with store.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                held, size = [], 0
                for record in decode_records(stream):
                    held.append(record)
                    size += record["payload_bytes"]
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the files that the manifest of ``folder`` names."""
    manifest = spark.read.schema("file string, records long, bytes long").parquet(f"{folder}/manifest")
    files = manifest.select("file").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(partial(_read_files, f"{folder}/archives"), RECORDS)


def run_archive_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written to archives and read back."""
    folder = work_folder(spark, "archive")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
