"""Write pages as WARC archives, give every record its own gzip member, and read records by offset.

Archives are first written as crawlers often leave them: one gzip stream per
file.  The normaliser inflates each file once, from front to back, writes every
record as a member of its own, and keeps a table of offsets in the folder ``index``
beside the archives, so they can be read without the job that wrote them.
Only one record is held in memory at a time.

A payload that occurs more than once is stored with the page of the smallest
id; the others are revisit records that refer to it.

Defined cases: null html is an empty payload; a page without an id revisits
like any other; pages that repeat the id of the stored page are stored too.  An
incomplete record at the end of an archive is left out.  A task that is run
again writes new files, and the offset table names those of the attempt that
finished, so a lost executor leaves no wrong data.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
INDEX = "archive string, offset long, length long, record_id string, record_type string"


def digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base32: five hexadecimal digits at a time become four letters."""
    code = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(code, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_texts(pages: DataFrame) -> DataFrame:
    """One WARC record, without its closing line ends, per row of ``page_id``, ``url``, ``html``."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", digest(F.col("html")))
    stored = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END)
    )
    block = F.when(F.col("again"), F.col("http")).otherwise(F.concat("http", "html"))
    lines = [
        F.lit("WARC/1.0"),
        F.when(F.col("again"), "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.when(F.col("again"), F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    return (
        rows.join(stored, "digest", "left").withColumn("again", again).withColumn("http", http).withColumn("block", block)
        .select(F.concat(F.concat_ws("\r\n", *lines), F.lit(END), F.col("block")).alias("value"))
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one gzip stream of records per partition to the new folder ``path``."""
    writer = record_texts(pages).write.option("lineSep", END).option("compression", "gzip")
    writer.option("zlib.compress.level", "BEST_SPEED").text(path)


def located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, header bytes, block) of every complete record of an inflated archive."""
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record: {line[:40]!r}")
            head = [line]
            while (line := stream.readline()).strip():
                head.append(line)
            fields = (h.decode("utf-8", "replace").partition(":") for h in head[1:])
            headers = {k.strip().lower(): v.strip() for k, _, v in fields}
            size = int(headers.get("content-length", 0))
            block = stream.read(size)
            if len(block) < size:
                return
            yield headers, b"".join(head), block
    except EOFError:
        return


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite all ``.gz`` archives under ``source`` into ``target`` with a member per record; returns the offset table."""

    def rewrite(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = located(path)
                out_store, folder = located(target)
                out_store.create_dir(folder)
                archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                rows, offset = [], 0
                with store.open_input_stream(name, compression=None) as raw, out_store.open_output_stream(archive, compression=None) as out:
                    for headers, head, block in records(io.BufferedReader(gzip.GzipFile(fileobj=raw))):
                        member = gzip.compress(head + b"\r\n" + block + END.encode(), 1, mtime=0)
                        out.write(member)
                        rows.append((f"{target}/{archive.rpartition('/')[2]}", offset, len(member), headers.get("warc-record-id"), headers.get("warc-type")))
                        offset += len(member)
                names = [c.split()[0] for c in INDEX.split(", ")]
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files.mapInArrow(rewrite, INDEX).write.parquet(f"{target}/index")
    return archive_index(spark, target)


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Offset table of a folder of normalised archives; archives that it doesn't name come from attempts that failed."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read each record of an offset table by itself: id, type, payload length and digest, and the record it refers to."""

    def read(batches):
        current, source = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != current:
                    store, name = located(archive)
                    current, source = archive, store.open_input_file(name)
                member = gzip.decompress(source.read_at(length, offset))
                headers, _, block = next(records(io.BytesIO(member)))
                http, _, payload = block.partition(END.encode())
                size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                stored = headers["warc-type"] == "response"
                code = base64.b32encode(hashlib.sha1(payload).digest()).decode() if stored else headers["warc-payload-digest"].removeprefix("sha1:")
                rows.append((headers["warc-record-id"], headers["warc-type"], len(payload) if stored else size, code, headers.get("warc-refers-to")))
            kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to"])

    return index.select("archive", "offset", "length").mapInArrow(
        read, "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string"
    )


def page_of(record_id: Column) -> Column:
    """Page id behind a record id, or null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
