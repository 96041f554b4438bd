"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block: a header line for ``filedesc://...``,
whose content names the format version and the fields of every later header
line.  Version 1 lines have five fields, version 2 lines ten.  The last field
is the length of the record in bytes, and a line feed follows each record.

Each ARC record becomes a WARC record with a synthesised identifier, date,
type and SHA-1 digests.  Of records with equal payloads one is stored as a
``response``; the others become ``revisit`` records that refer to it and hold
only their HTTP headers.  WARC files are written and read by Spark's own
readers and writers, so they can lie on any file system it reaches; each is
one gzip stream.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.staging import stage_table
from ..session import ship_package

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

ARC_FIELDS = ("url string, ip string, archive_date string, content_type string, "
              "arc_version int, head binary, payload binary, payload_bytes long, "
              "payload_digest string, file string, position long")
WARC_FIELDS = ("record_type string, record_id string, url string, date string, refers_to string, "
               "head binary, payload_bytes long, payload_digest string")

# Rows that a Python worker hands over at a time, and the bytes after which it does so earlier.
BATCH_ROWS = 500
BATCH_BYTES = 16 << 20


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's headers (with the empty line) and its payload.  A
    block that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[:end + 4], block[end + 4:])


def opened(content: bytes) -> io.BufferedReader:
    """A file's bytes as a stream, unpacked on the way if they are gzipped."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw)


def parse_arc(stream: io.BufferedReader) -> Iterator[dict]:
    """The records of one ARC file, the version block included."""
    fields: list[str] = []
    version, position = 0, 0
    while line := stream.readline():
        start, position = position, position + len(line)
        if not line.strip():
            continue
        # The URL comes first and may hold spaces; the other fields do not.
        width = len(fields) or (10 if len(line.split()) >= 10 else 5)
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", width - 1)
        if len(values) != width or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line at byte {start}: {line[:200]!r}")
        block = stream.read(int(values[-1]))
        if len(block) != int(values[-1]):
            raise ValueError(f"ARC record at byte {start} is cut off")
        position += len(block)
        if not fields:
            first, names = block.decode("utf-8", "replace").splitlines()[:2]
            version, fields = int(first.split()[0]), names.lower().split()
        head, payload = split_http(block)
        yield {"url": values[0], "ip": values[1], "archive_date": values[2],
               "content_type": values[3], "arc_version": version, "head": head,
               "payload": payload, "payload_bytes": len(payload),
               "payload_digest": digest(payload), "position": start}


def parse_warc(stream: io.BufferedReader) -> Iterator[dict]:
    """The records of one WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        head, payload = split_http(block)
        revisit = headers["warc-type"] == "revisit"
        yield {"record_type": headers["warc-type"], "record_id": headers["warc-record-id"],
               "url": headers.get("warc-target-uri"), "date": headers["warc-date"],
               "refers_to": headers.get("warc-refers-to"), "head": head,
               "payload_bytes": None if revisit else len(payload),
               "payload_digest": (headers["warc-payload-digest"].removeprefix("sha1:")
                                  if revisit else digest(payload))}


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    ship_package(spark)
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    shape = pa.schema([(n, types[f.split()[1]]) for n, f in zip(names, schema.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                held, size = [], 0
                for record in parse(opened(content.as_py())):
                    record["file"] = name.as_py()
                    held.append(record)
                    size += record["payload_bytes"] or 0
                    if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, shape)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, shape)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(records, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of every ARC file in ``path`` (see ``ARC_FIELDS``)."""
    return _read(spark, path, parse_arc, ARC_FIELDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of every WARC file in ``path`` (see ``WARC_FIELDS``).  The
    payload of a revisit is not in its record, so its length is NULL."""
    return _read(spark, path, parse_warc, WARC_FIELDS)


def warc_date(archive_date: Column) -> Column:
    """``yyyyMMddHHmmss``, or a beginning of it, as ``yyyy-MM-ddTHH:mm:ssZ``."""
    full = F.concat(archive_date, F.substring(F.lit("00000101000000"), F.length(archive_date) + 1,
                                              F.lit(14)))
    return F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")


def _record_id(file: Column, position: Column) -> Column:
    h = F.md5(F.concat_ws(" ", file, position))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line; nothing when the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def convert_to_warc(arc: DataFrame, path: str, preferred: Column | None = None,
                    least_bytes: int = 0) -> None:
    """Write the records of ``arc`` (from ``read_arc``) as WARC files to the new
    folder ``path``.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    largest ``preferred`` (by default, the latest date) is the response.  NULLs
    and ties are settled by the record's identifier."""
    spark = arc.sparkSession
    records = arc.withColumn("record_id", _record_id(F.col("file"), F.col("position"))).withColumn(
        "type", F.when(F.col("url").startswith("filedesc:"), "warcinfo")
        .when(F.length("head") > 0, "response").otherwise("resource"))
    place = F.struct((F.col("archive_date") if preferred is None else preferred).alias("order"),
                     F.col("record_id"))
    index = stage_table(spark, records.where(
        (F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes))
        .select("record_id", "payload_digest", "payload_bytes", place.alias("place")), "warc-index")
    same = ["payload_digest", "payload_bytes"]
    stored = index.groupBy(*same).agg(F.max("place").alias("stored"), F.min("place").alias("other"))
    repeated = stored.where(F.col("stored") != F.col("other"))
    revisits = index.join(repeated, same).where(
        F.col("record_id") != F.col("stored.record_id")).select(
        "record_id", F.col("stored.record_id").alias("refers_to"))

    joined = records.join(revisits, "record_id", "left")
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    kind = F.when(revisit, "revisit").otherwise(F.col("type"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.col("record_id")),
        _header("WARC-Date", warc_date(F.col("archive_date"))),
        _header("WARC-Target-URI", F.when(kind != "warcinfo", F.col("url"))),
        _header("WARC-Filename", F.when(kind == "warcinfo", F.col("url"))),
        _header("WARC-IP-Address", F.col("ip")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", F.col("refers_to")),
        _header("Content-Type", F.when(F.length("head") > 0, "application/http; msgtype=response")
                .otherwise(F.col("content_type"))),
        _header("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    (joined.select(F.concat(head, block.cast("string")).alias("record"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").text(path))


def resolved(warc: DataFrame) -> DataFrame:
    """``warc`` (from ``read_warc``) with the payload length of revisits, taken
    from the records they refer to, and ``stored_head``, the HTTP headers of
    those records."""
    stored = warc.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"),
        F.col("head").alias("stored_head"))
    return (warc.join(stored, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "stored_bytes"))
            .drop("stored_bytes"))
