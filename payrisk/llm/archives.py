"""Write web pages to WARC archives in a deterministic order, and read them back.

Pages are cut into shards by ranges of their id that hold about equally many bytes. Each shard
is written in id order; a new file starts when the compressed size reaches a limit. Tasks write
under temporary names and report what they wrote; only then are the files of successful tasks
renamed and listed in a manifest, so that lost or repeated tasks leave no record twice.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BINS = 4096
#: Groups of equal payloads, of some 50 bytes each, that may be sent to every task.
_BROADCAST_ROWS = 200_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, keeper: int | None, revisit: bool, date: str) -> bytes:
    """One uncompressed WARC record; a revisit has the headers of the payload but not the payload."""
    digest = _digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Refers-To": _record_id(keeper, digest) if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": keeper if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 32 << 20, shard_bytes: int = 64 << 20, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> list[dict]:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) below a new folder.

    Of pages with equal payloads of at least `min_bytes`, the one with the largest page_id is the
    response and the others are revisits of it; rows that repeat that id are responses too. Null
    html is an empty payload, a null url is left out, and null ids come first and refer to the
    others. Other columns are ignored; an empty table gives a manifest without files. `folder` has
    to be one that all executors reach. Returns the manifest, also written as `manifest.json`.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumns({"bytes": F.octet_length("html").cast("long"), "digest": F.unhex(F.sha1("html"))})
    low, high = rows.agg(F.min("page_id"), F.max("page_id")).first()
    width = ((high or 0) - (low or 0)) // _BINS + 1
    rows = rows.withColumn("bin", F.coalesce(F.floor((F.col("page_id") - F.lit(low or 0)) / F.lit(width)), F.lit(0)).cast("int"))
    held = dict(rows.groupBy("bin").agg(F.sum("bytes")).collect())  # at most _BINS rows
    before = np.cumsum([0, *(held.get(b, 0) for b in range(_BINS))])[:-1]
    shard_of = np.unique(before // shard_bytes, return_inverse=True)[1].tolist()
    shards = rows.sparkSession.createDataFrame(list(enumerate(shard_of)), "bin int, shard int")

    keepers = rows.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1").drop("copies").checkpoint()
    if keepers.count() <= _BROADCAST_ROWS:  # spares a shuffle of all payloads
        keepers = F.broadcast(keepers)
    marked = rows.join(keepers, "digest", "left").join(F.broadcast(shards), "bin")
    marked = marked.withColumn("revisit", F.coalesce((F.col("bytes") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("keeper")) & F.col("keeper").isNotNull(), F.lit(False)))
    ordered = marked.select("shard", "page_id", "url", "html", "keeper", "revisit").repartition(max(shard_of) + 1, "shard").sortWithinPartitions("shard", "page_id", "url", "html")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        shard, part, out, size, records, temporary, done = None, 0, None, 0, 0, "", []

        def close() -> None:
            if out is not None:
                out.close()
                done.append((f"pages-{shard:06d}-{part:05d}.warc.gz", temporary, records, size))

        for batch in batches:
            for row_shard, page_id, url, html, keeper, revisit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row_shard != shard or size >= file_bytes:
                    close()
                    shard, part = row_shard, part + 1 if row_shard == shard else 0
                    size, records, temporary = 0, 0, f"_writing-{uuid.uuid4().hex}"
                    out = store.open_output_stream(f"{root}/{temporary}")
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(build_record(page_id, url, html.encode(), keeper, revisit, date)) + packer.flush()
                out.write(member)
                size, records = size + len(member), records + 1
        close()
        names = ["file", "temporary", "records", "bytes"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    reports = ordered.mapInArrow(write, "file string, temporary string, records long, bytes long").collect()
    written = sorted((r.asDict() for r in reports), key=lambda r: r["file"])
    for entry in written:
        store.move(f"{root}/{entry.pop('temporary')}", f"{root}/{entry['file']}")
    with store.open_output_stream(f"{root}/_manifest.tmp") as out:
        out.write(json.dumps(written, indent=1).encode())
    store.move(f"{root}/_manifest.tmp", f"{root}/manifest.json")
    return written


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a compressed archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as archive:
        while line := archive.readline():
            if line.strip():
                fields = {}
                while (line := archive.readline()).strip():
                    name, _, value = line.decode().partition(":")
                    fields[name] = value.strip()
                yield fields, archive.read(int(fields["Content-Length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records below a folder: page_id, url, payload (null for revisits), payload_bytes,
    payload_digest (checked against the payload where there is one), record_type and refers_to.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in read_records(content.as_buffer()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit, digest = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if not revisit and _digest(payload) != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    length = int(head.rpartition(b"Content-Length:")[2]) if revisit else len(payload)
                    number = lambda name: int(fields[name]) if name in fields else None
                    rows.append((number("Page-ID"), fields.get("WARC-Target-URI"), None if revisit else payload, length, digest, fields["WARC-Type"], number("Refers-To-Page-ID")))
                    size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")
