"""Web archives (WARC 1.1) written and read by parallel tasks.

Records are sorted by page id. Ids are cut into segments of fixed width, and a
segment's files roll over by compressed size, so the same pages always give the
same files, whatever the number of partitions. A task writes under temporary names.
Only files listed by tasks that succeeded are renamed, and the manifest written
after that is what makes an archive complete; readers open nothing else.

Paths go through Arrow's file systems, so tasks write where Spark's checkpoints go.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_IDS = 4096
FILE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 1000
CRAWL_DATE = "2026-01-01T00:00:00Z"
READ_BYTES = 1 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "segment long, number int, written string, path string, records long, bytes long"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: the page's HTTP response, or for a revisit only the response's header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id),
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~"), "WARC-Date": date,
        "WARC-Payload-Digest": _sha1(payload), "WARC-Block-Digest": _sha1(block),
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id`` and payload ``digest`` of repeated payloads, and in ``refers_to`` the largest page id that has the same one.

    Only ids and digests are shuffled; they are written to ``folder`` first, so that the markup is read once for them.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    (pages.filter(F.octet_length(payload) >= MIN_REVISIT_BYTES).select("page_id", F.sha1(payload).alias("digest"))
     .write.parquet(f"{folder}/pending-digests"))
    known = pages.sparkSession.read.parquet(f"{folder}/pending-digests")
    repeated = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return known.join(repeated, "digest").filter("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def write(pages: DataFrame, folder: str, date: str = CRAWL_DATE, file_bytes: int = FILE_BYTES,
          segment_ids: int = SEGMENT_IDS) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of each row as a record into a new folder; return the manifest.

    Null markup is an empty payload. Repeated rows are written as often as they occur, and rows
    without an id go to a segment of their own.
    """
    spark = pages.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/pending", recursive=True)
        attempt, out, done = uuid.uuid4().hex, None, []

        def close() -> None:
            if out is not None:
                out.close()
                done[-1]["bytes"] = size

        size, page_id, same_payload = 0, None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page_id:
                    page_id, same_payload = row["page_id"], {}
                if row["digest"] is not None:  # sorted before the page that it is about
                    same_payload[row["digest"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode()
                refers_to = same_payload.get(hashlib.sha1(payload).hexdigest()) if same_payload else None
                member = make_record(page_id, row["url"], payload, refers_to, date)
                same = done and done[-1]["segment"] == row["segment"]
                if not same or size + len(member) > file_bytes:
                    close()
                    number = done[-1]["number"] + 1 if same else 0
                    segment = "none" if row["segment"] is None else f"{row['segment']:012d}"
                    done.append({"segment": row["segment"], "number": number, "records": 0, "bytes": 0,
                                 "written": f"{root}/pending/{attempt}-{len(done)}",
                                 "path": f"{root}/pages-{segment}-{number:05d}.warc.gz"})
                    out, size = store.open_output_stream(done[-1]["written"], compression=None), 0
                out.write(member)
                size += len(member)
                done[-1]["records"] += 1
        close()
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema([
            ("segment", pa.int64()), ("number", pa.int32()), ("written", pa.string()), ("path", pa.string()),
            ("records", pa.int64()), ("bytes", pa.int64())]))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for written, path in zip(batch.column("written").to_pylist(), batch.column("path").to_pylist()):
                if store.get_file_info(written).type != fs.FileType.NotFound:  # else an earlier attempt has moved it
                    store.move(written, path)
            yield batch

    rows = pages.select("page_id", "url", "html").unionByName(revisits(pages, folder), allowMissingColumns=True)
    (rows.withColumn("segment", F.floor(F.col("page_id") / segment_ids).cast("long"))
     .repartitionByRange("segment").sortWithinPartitions("segment", "page_id", F.col("digest").isNull(), "url", "html")
     .mapInArrow(pack, _MANIFEST).write.parquet(f"{folder}/pending-manifest"))
    (spark.read.parquet(f"{folder}/pending-manifest").mapInArrow(publish, _MANIFEST).drop("written")
     .write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """Unpack a file's gzip members one after another."""
    unpack, parts, data = zlib.decompressobj(31), [], stream.read(READ_BYTES)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        data = data or stream.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> dict:
    """Fields of a record; its digests are checked against its content."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    if _sha1(block) != headers["WARC-Block-Digest"]:
        raise ValueError(f"block digest of {headers['WARC-Record-ID']} differs")
    if headers["WARC-Type"] == "response" and _sha1(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(f"payload digest of {headers['WARC-Record-ID']} differs")
    number = lambda name: int(name[len("<urn:x-page:"):-1]) if name and name != _name(None) else None
    return {
        "page_id": number(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex(),
        "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To")),
    }


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a complete archive, a task for each file at most."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("path")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with store.open_input_stream(path, compression=None) as stream:
                    for record in _members(stream):
                        rows.append(parse_record(record))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(unpack, _RECORD)
