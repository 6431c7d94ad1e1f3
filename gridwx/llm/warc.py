"""Write pages as WARC archives in deterministic shards, and read archives back.

Records are sorted into ranges of their key of equal size; each range fills files up to a compressed size. Files are
written under temporary names, listed in a manifest, and renamed once the manifest
is complete, so a reader never sees part of a file or the work of a lost task.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwx.llm.tables import staged

MIN_REVISIT = 100
END = b"\r\n\r\n"
PIECE = 1 << 16
FILES = "file string, temporary string, records bigint, bytes bigint"
RECORDS = ("key bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")


def write_archives(df: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   shard_bytes: int = 64 << 20, roll_bytes: int = 32 << 20, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row to ``path``, a new folder that all tasks reach; returns the manifest.

    Of equal payloads of at least 100 bytes, the one with the smallest key is stored and the others are
    revisits that refer to it; a repeated row revisits its own key. NULL payloads are empty, and an empty table gives
    no files. Shards are ranges of keys with about ``shard_bytes`` of payload each, however far apart the keys
    lie; rows without a key fill files of their own. The same rows give the same files.

    What is a revisit and where shards begin follows from keys, digests and lengths alone. Payloads are
    moved once, to their shard, where short notes tell which of them are revisits.
    """
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = df.select(F.col(key).alias("key"), F.col(url).alias("url"), data.alias("payload"), F.sha2(data, 256).alias("digest"))
    index = staged(rows.select("key", "digest", F.length("payload").alias("size")).repartitionByRange("key").sortWithinPartitions("key"),
                   "warc-index")
    bounds = np.array([r.start for r in shard_starts(index.where("key is not null"), shard_bytes).collect()], np.int64)

    @F.pandas_udf("bigint")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), "right") - 1)

    first = (index.where(F.col("size") >= MIN_REVISIT).groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    notes = index.select("key", "digest").distinct().join(first, "digest").select(
        "key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "first")
    both = rows.withColumn("first", F.lit(None).cast("bigint")).unionByName(notes)
    shard = F.when(F.col("key").isNull(), F.concat(F.lit("no-key-"), F.substring("digest", 1, 2))).otherwise(
        F.format_string("%08d", shard_of(F.coalesce("key", F.lit(0)))))
    # NULL payloads sort first, so a note comes before its records.
    dealt = (both.withColumn("shard", shard).withColumn("is_record", F.col("payload").isNotNull())
             .repartition("shard").sortWithinPartitions("shard", "key", "digest", "is_record", "url")
             .select("shard", "key", "url", "payload", "digest", "first"))
    manifest = staged(dealt.mapInArrow(lambda b: _write(b, path, roll_bytes, date), FILES), "warc-files")
    return staged(manifest.mapInArrow(lambda b: _publish(b, path), FILES), "warc-manifest").drop("temporary")


def shard_starts(index: DataFrame, shard_bytes: int) -> DataFrame:
    """The smallest key of every shard (column ``start``), in order.

    ``index`` is a written table (key, size) whose files hold ranges of keys. Sizes are summed within files, then
    over files, so the sums do not depend on where files begin.
    """
    by_key = index.groupBy("key", F.input_file_name().alias("file")).agg(F.sum("size").alias("size"))
    files = by_key.groupBy("file").agg(F.min("key").alias("from"), F.sum("size").alias("size"))
    before = F.sum("size").over(Window.orderBy("from", "file")) - F.col("size")
    within = F.sum("size").over(Window.partitionBy("file").orderBy("key")) - F.col("size")
    placed = by_key.withColumn("within", within).join(files.select("file", before.alias("before")), "file")
    shard = F.floor((F.col("before") + F.col("within")) / shard_bytes)
    return placed.groupBy(shard.alias("shard")).agg(F.min("key").alias("start")).orderBy("start").select("start")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, with ``RECORDS`` as columns."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    return files.select("content").mapInArrow(_read, RECORDS)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path; Spark's names for S3 mean the same store."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def record(key, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One gzip member with a WARC record: an HTTP response, or a revisit with its headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    body = http if refers_to is not None else http + payload
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{key} {url} {digest}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:uuid:{name}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()), "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": refers_to is not None and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" or None,
        "Source-Key": key, "Refers-To-Source-Key": refers_to,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + END + body + END) + packer.flush()


def _write(batches, path, roll_bytes, date):
    store, root = _open(path)
    store.create_dir(f"{root}/_temporary", recursive=True)
    out, shard, number, size, records, temporary, last, known = None, None, 0, 0, 0, "", None, None

    def close():
        out.close()
        return pa.RecordBatch.from_pydict({
            "file": [f"{shard}-{number:05d}.warc.gz"], "temporary": [temporary],
            "records": pa.array([records], pa.int64()), "bytes": pa.array([size], pa.int64())})

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            to, key, url, payload, digest, first = row
            if payload is None:
                known = key, digest, first
                continue
            if out and (to != shard or size >= roll_bytes):
                yield close()
                out, number = None, number + 1
            if out is None:
                number = number if to == shard else 0
                shard, size, records, temporary = to, 0, 0, f"_temporary/{uuid.uuid4().hex}"
                out = store.open_output_stream(f"{root}/{temporary}", compression=None)
            first = known[2] if known and known[:2] == (key, digest) else None
            repeated = first is not None and (key != first or last == (key, digest))
            data = record(key, url, payload, digest, first if repeated else None, date)
            out.write(data)
            size, records, last = size + len(data), records + 1, (key, digest)
    if out:
        yield close()


def _publish(batches, path):
    store, root = _open(path)
    for batch in batches:
        for file in batch.to_pylist():
            source, target = f"{root}/{file['temporary']}", f"{root}/{file['file']}"
            # A repeated task finds the file renamed already.
            if store.get_file_info(source).type != fs.FileType.NotFound:
                store.move(source, target)
        yield batch


def members(content: bytes):
    """The records of an archive, unpacked one gzip member at a time."""
    view, at = memoryview(content), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            parts.append(unpacker.decompress(view[at:at + PIECE]))
            at += PIECE
        at = min(at, len(view)) - len(unpacker.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """The columns of a record. Length and digest of a response are those of the payload read, and
    must equal its headers; a revisit has no payload, so they are taken from its headers.
    """
    head, _, rest = data.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(END)
    length = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response:
        stated, length, digest = (length, digest), len(payload), hashlib.sha256(payload).hexdigest()
        if stated != (length, digest):
            raise ValueError(f"payload of {fields['WARC-Record-ID']} has {length} bytes and SHA-256 {digest}, "
                             f"but its headers say {stated[0]} and {stated[1]}")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"key": number("Source-Key"), "url": fields.get("WARC-Target-URI"),
            "payload": payload if response else None, "payload_bytes": length,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number("Refers-To-Source-Key")}


def _read(batches):
    schema = pa.schema([("key", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for data in members(content.as_py()):
                rows.append(parse_record(data))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)
