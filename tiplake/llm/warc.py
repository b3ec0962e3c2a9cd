"""Web archives: a deterministic sharded WARC writer and its reader.

The same pages give the same files, byte for byte, however many tasks write
them: records are sorted by page id, shards begin at fixed positions of that
order, a file is closed once its compressed size is reached, and headers,
record ids and digests come from the record alone. A file is written under a
temporary name and then renamed, so a lost task leaves nothing half-written
under a final name. The manifest is written last; readers open only files it
lists.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tiplake.fs import arrow_filesystem
from tiplake.operators.windows import global_row_number

MANIFEST = "manifest.parquet"
MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _record(row: dict, date: str) -> bytes:
    """One record. A revisit carries the HTTP header only; its Content-Length
    there is that of the full payload."""
    payload, digest, first = row["payload"] or b"", row["digest"], row["refers_to"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if first is not None else head + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or f"urn:page:{row['page_id']}")
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Target-URI", url), ("WARC-Date", date),
              ("WARC-Record-ID", _record_id(row["page_id"], digest)), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}")]
    if row["page_id"] is not None:
        fields.append(("Page-ID", row["page_id"]))
    if first is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(first, digest)), ("Refers-To-Page-ID", first)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


class _File:
    """A file of the archive, under a temporary name until it is closed."""

    def __init__(self, folder: str, name: str):
        self.fs, self.folder = arrow_filesystem(folder)
        self.name, self.temporary = name, f"{self.folder}/.{name}.{uuid.uuid4().hex}"
        self.out, self.records, self.bytes, self.sum = self.fs.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()

    def add(self, record: bytes, level: int) -> None:
        member = gzip.compress(record, level, mtime=0)
        self.out.write(member)
        self.sum.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def close(self) -> tuple:
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        return self.name, self.records, self.bytes, self.sum.hexdigest()


def _write_shards(folder: str, file_bytes: int, date: str, level: int):
    """Rows come sorted by shard, page and digest; a row without ``is_page``
    says which page the next pages of that id and digest refer to."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, file, shard, number, referral = [], None, None, 0, (None, None, None)
        for row in (row for batch in batches for row in batch.to_pylist()):
            if not row["is_page"]:
                referral = row["page_id"], row["digest"], row["refers_to"]
                continue
            if file and (row["shard"] != shard or file.bytes >= file_bytes):
                done.append(file.close())
                file, number = None, number + 1 if row["shard"] == shard else 0
            if not file:
                shard, file = row["shard"], _File(folder, f"{row['shard']:06d}-{number:04d}.warc.gz")
            row["refers_to"] = referral[2] if referral[:2] == (row["page_id"], row["digest"]) else None
            file.add(_record(row, date), level)
        if file:
            done.append(file.close())
        names = ["file", "records", "bytes", "sha256"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done], pa.schema(
            [("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))
    return write


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = 100, shard_bytes: int = 1 << 26,
                  file_bytes: int = 1 << 28, date: str = "1970-01-01T00:00:00Z", level: int = 6) -> DataFrame:
    """Write ``pages (page_id, url, html)`` into a new ``folder`` that all
    executors share, and return the manifest.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with
    the smallest id is a response and the others revisit it. A null page is
    an empty payload, a null address becomes ``urn:page:<id>``. Pages that
    repeat the smallest id are responses too; pages without an id can revisit
    but are not referred to. No pages give an empty manifest."""
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    sizes = pages.select("page_id", "digest", F.octet_length("payload").cast("long").alias("size"))

    first = (sizes.where(F.col("size") >= revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    revisits = (sizes.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .where("refers_to is not null").select("page_id", "digest", "refers_to").distinct())

    total = sizes.agg(F.count(F.lit(1)), F.sum("size")).first()
    shard_rows = max(1, shard_bytes * total[0] // max(1, total[1] or 0))
    ordered = global_row_number(sizes.select("page_id"), [F.asc_nulls_first("page_id")], "position")
    starts = [r[0] for r in ordered.where((F.col("position") % shard_rows == 0) & F.col("page_id").isNotNull())
              .select("page_id").distinct().orderBy("page_id").collect()]  # one id for each shard

    @pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(starts, x) if x == x and x is not None else 0 for x in ids], dtype="int32")

    rows = (pages.select("page_id", "url", "payload", "digest", F.lit(None).cast("long").alias("refers_to"), F.lit(True).alias("is_page"))
            .unionByName(revisits.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
            .withColumn("shard", shard("page_id")))
    fs, inner = arrow_filesystem(folder)
    fs.create_dir(inner)
    order = ["shard", F.asc_nulls_first("page_id"), "digest", "is_page", "url"]
    (rows.repartitionByRange(len(starts) + 1, "shard").sortWithinPartitions(*order)
     .mapInArrow(_write_shards(folder, file_bytes, date, level), MANIFEST_SCHEMA)
     .write.parquet(f"{folder}/{MANIFEST}"))
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def _fields(stream) -> dict[str, str]:
    """Header fields up to the empty line; nothing at the end of the file."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _read_files(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inner = arrow_filesystem(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        number = lambda fields, name: int(fields[name]) if name in fields else None
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows = []
            with fs.open_input_stream(f"{inner}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                while fields := _fields(stream):
                    block = stream.read(int(fields["content-length"]))
                    if len(block) != int(fields["content-length"]) or stream.read(4) != b"\r\n\r\n":
                        raise ValueError(f"{name} ends within a record")
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest, size = fields["warc-payload-digest"].removeprefix("sha256:"), len(payload)
                    if fields["warc-type"] == "revisit":
                        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
                    elif hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload of {fields['warc-record-id']} is damaged")
                    rows.append(dict(zip(schema.names, (number(fields, "page-id"), fields["warc-target-uri"], fields["warc-type"],
                                                        size, digest, number(fields, "refers-to-page-id")))))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)
    return read


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the manifest. Each payload is checked
    against its digest; a damaged or short file stops the read."""
    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(_read_files(folder), RECORD_SCHEMA)
