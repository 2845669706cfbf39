"""Deterministic web archives: pages written as WARC files and read back.

Records are ordered by page number and cut into shards at pages whose hash
says so, which does not depend on how Spark split the work.  Only every eighth
such page begins a shard, as that gives shards of similar size.  Very large
tables get larger shards rather than more than ``MOST_SHARDS``.  A task writes a
shard's records in order and starts a new file when the compressed size is
reached.  Headers and digests are made anew from the payloads; a payload that
an earlier page already has becomes a revisit record that refers to it.

Files are written under temporary names, which differ for every attempt.  The
rows that Spark commits name the files that count; those are moved to their
final names, and the manifest, written last, makes the archive complete.
Readers open only what the manifest lists.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1, sha256

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finplan.llm.texts import ship
from finplan.workers import ship_package

SHARD_PAGES = 4_000
MARKS_PER_SHARD = 8
MOST_SHARDS = 100_000
FILE_BYTES = 64 << 20
LEVEL = 5
DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, temporary string, records bigint, bytes bigint, sha256 string"


def storage(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or storage address, and the path within it."""
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record_id(page: int | None, of: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}:{of}')}>"


def record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str = DATE) -> bytes:
    """One WARC record.  With ``first``, the page that already holds the payload, it is a revisit without the payload."""
    own = digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", record_id(page, own)), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if page is not None:
        fields.append(("Page-ID", page))
    if first is not None:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", record_id(first, own)), ("Refers-To-Page-ID", first)]
    fields += [("WARC-Payload-Digest", f"sha1:{own}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "surrogatepass").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or f"sha1:{digest(block)}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
        yield fields, block


class _Writer:
    """Writes records to temporary files and tells what each file holds."""

    def __init__(self, root: str, file_bytes: int) -> None:
        self.root, self.most, self.file = root, file_bytes, None
        self.store, self.base = storage(root)
        self.attempt = uuid.uuid4().hex
        self.done: list[dict] = []

    def add(self, shard: int, data: bytes) -> None:
        if self.file and (self.shard != shard or self.size >= self.most):
            self.close()
        if not self.file:
            self.part = self.part + 1 if getattr(self, "shard", None) == shard else 0
            self.shard, self.size, self.records, self.sum = shard, 0, 0, sha256()
            self.name = f"pages-{shard:07d}-{self.part:04d}.warc.gz"
            self.file = self.store.open_output_stream(f"{self.base}/_temporary/{self.attempt}-{self.name}", compression=None)
        packed = gzip.compress(data, LEVEL, mtime=0)
        self.file.write(packed)
        self.sum.update(packed)
        self.size += len(packed)
        self.records += 1

    def close(self) -> None:
        if self.file:
            self.file.close()
            self.file = None
            self.done.append({"file": self.name, "temporary": f"{self.attempt}-{self.name}", "records": self.records,
                              "bytes": self.size, "sha256": self.sum.hexdigest()})


def write(pages: DataFrame, root: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0,
          shard_pages: int = SHARD_PAGES, file_bytes: int = FILE_BYTES, most_shards: int = MOST_SHARDS) -> None:
    """Write all pages as an archive in the new folder ``root``.

    A null page text is an empty payload.  Of pages with equal payloads of at
    least ``least_bytes``, the smallest page number is the response and the
    others are revisits; smaller payloads are all responses.  Rows without a
    page number come first and are always responses.  Rows that repeat a page
    are each written.
    """
    ship_package()
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    # Marked pages come to the driver, a few numbers per shard and so a bounded amount; the last of each few begins the next shard.
    shard_pages = max(shard_pages, rows.count() // most_shards)
    marked = F.pmod(F.xxhash64("page"), F.lit(max(1, shard_pages // MARKS_PER_SHARD))) == 0
    marks = rows.where(marked & F.col("page").isNotNull()).select("page").distinct().toArrow()["page"]
    shipped = ship(pages, np.sort(marks.to_numpy())[MARKS_PER_SHARD - 1::MARKS_PER_SHARD])

    known = rows.where(F.octet_length("payload") >= least_bytes).select("page", F.sha1("payload").alias("sum")).where(F.col("page").isNotNull())
    first = known.groupBy("sum").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last").drop("last")
    revisits = known.join(first, "sum").where("page > first").select("page", "sum", "first").distinct()

    @F.pandas_udf("long")
    def shard(page):
        return page.__class__(np.searchsorted(shipped.value["value"], page.fillna(-(1 << 62)).to_numpy(), "right"))

    # A revisit's note sorts just before its page, so the writer meets it first.
    nothing = F.lit(None)
    notes = revisits.select("page", F.col("sum").alias("url"), nothing.cast("binary").alias("payload"), "first")
    both = rows.withColumn("first", nothing.cast("long")).unionByName(notes).withColumn("shard", shard("page"))
    ordered = both.repartition("shard").sortWithinPartitions("shard", F.col("page").asc_nulls_first(), F.col("payload").asc_nulls_first(), "url")
    columns = pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])

    def run(batches):
        writer, at, notes = _Writer(root, file_bytes), None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, payload, first, shard = (c[i].as_py() for c in batch.columns)
                if page != at:
                    at, notes = page, {}
                if payload is None:
                    notes[url] = first
                else:
                    writer.add(shard, record(page, url, payload, notes.get(sha1(payload).hexdigest()) if notes else None))
        writer.close()
        yield pa.RecordBatch.from_pylist(writer.done, schema=columns)

    def move(batches):
        store, base = storage(root)
        for batch in batches:
            for f in batch.to_pylist():
                source, target = f"{base}/_temporary/{f['temporary']}", f"{base}/{f['file']}"
                if store.get_file_info(source).type != pafs.FileType.NotFound:
                    store.move(source, target)
                elif store.get_file_info(target).size != f["bytes"]:
                    raise FileNotFoundError(source)
            yield batch

    store, base = storage(root)
    store.create_dir(f"{base}/_temporary", recursive=True)
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{root}/_written")
    spark.read.parquet(f"{root}/_written").mapInArrow(move, MANIFEST).drop("temporary").write.parquet(f"{root}/manifest")


def read(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of an archive: page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload.

    The payload of a revisit is null; its size and digest are those of the full
    payload.  Every block and payload is checked against its digest.
    """
    ship_package()
    columns = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                         ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def row(fields, block):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        own, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
        if response and (len(payload) != size or digest(payload) != own):
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        number = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")}
        return {"page_id": number["Page-ID"], "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": own,
                "record_type": fields["WARC-Type"], "refers_to": number["Refers-To-Page-ID"], "payload": payload if response else None}

    def run(batches):
        store, base = storage(root)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    rows = []
                    for fields, block in read_records(stream):
                        rows.append(row(fields, block))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, schema=columns)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=columns)

    files = spark.read.parquet(f"{root}/manifest").select("file")
    return files.repartition(2 * spark.sparkContext.defaultParallelism, "file").mapInArrow(
        run, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary")
