"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a version block, whose last line names the fields that
every record's header line holds; the last of them declares the length of the
record's content.  The converter walks from record to record by these lengths, so
nothing inside a page can be taken for a header.  A header line that doesn't fit is
skipped, and the search goes on at the next line.

WARC records are written by Spark's text writer: the separator that it puts after
every row is the end that the format asks for.  Files are found, read and written by
Spark alone, so archives may lie wherever Spark can read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURE = ("record_id string, url string, date string, kind string, content_type string, http_headers string, "
           "block binary, payload_bytes long, payload_digest string")
RECORD = ("record_id string, record_type string, url string, date string, http_headers string, payload binary, "
          "payload_bytes long, payload_digest string, intact boolean, refers_to string, number long, refers_to_number long")
#: Fields of an ARC header line by format version, for files whose version block names none.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
END = "\r\n\r\n"
#: Rows handed to Spark at once hold about this many bytes.
BATCH_BYTES = 1 << 24
#: Captures with equal payloads are spread over this many tasks.
SPREAD = 32


def _stream(content: bytes | None) -> BinaryIO:
    raw = io.BytesIO(content or b"")
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if raw.getvalue()[:2] == b"\x1f\x8b" else raw


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _http(block: bytes) -> tuple[str | None, bytes]:
    """The header lines of an HTTP response and its body; other content has no headers."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.start()] if end else block).decode("latin-1"), block[end.end():] if end else b""


def arc_records(content: bytes | None) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record of an ARC file, gzipped or not.

    A record cut off by the end of the file keeps what is there.
    """
    stream, fields = _stream(content), ARC_FIELDS["1"].split()
    while line := stream.readline():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        opening = text.startswith("filedesc:")
        # only the URL of a record may hold blanks
        values = text.split() if opening else text.rsplit(" ", len(fields) - 1)
        if len(values) < 5 or not re.fullmatch(r"\d{8,14}", values[2]) or not values[-1].isdecimal():
            continue
        block = stream.read(int(values[-1]))
        if opening:
            version, _, rest = block.decode("utf-8", "replace").partition("\n")
            named = rest.split("\n")[0].split()
            fields = named if len(named) >= 5 else ARC_FIELDS.get(version.split(" ")[0], ARC_FIELDS["1"]).split()
        else:
            yield dict(zip(fields, values)), block


def _batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if size >= BATCH_BYTES:
            yield pd.DataFrame(part, columns=names, dtype=object)
            part, size = [], 0
    if part:
        yield pd.DataFrame(part, columns=names, dtype=object)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def read_arc(files: DataFrame) -> DataFrame:
    """The captures in ARC files, given as Spark's ``binaryFile`` reader returns them.

    Files may be gzipped, of version 1 or 2, empty or null.  An identifier is made from
    a capture's file and place in it, so reading a file again gives the same ones.
    ``kind`` is ``response`` for HTTP responses and ``resource`` for anything else.
    """
    def captures(parts):
        for part in parts:
            for path, content in zip(part["path"], part["content"]):
                for i, (header, block) in enumerate(arc_records(content)):
                    http_headers, payload = _http(block)
                    day = header["Archive-date"].ljust(14, "0")
                    yield (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{i}')}>", header["URL"],
                           f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
                           "resource" if http_headers is None else "response", header["Content-type"], http_headers,
                           block, len(payload), _digest(payload))
    return files.select("path", "content").mapInPandas(lambda parts: _batches(captures(parts), _names(CAPTURE)), CAPTURE)


def warc_records(captures: DataFrame, number: str, revisit_bytes: int = 0) -> DataFrame:
    """A column ``record`` with a WARC record for every capture of ``read_arc``.

    Of captures with equal payloads of at least ``revisit_bytes``, the one with the
    smallest ``number`` (a whole number; ties go to the smaller identifier) is written
    in full.  The others become revisits, which refer to it and hold their HTTP headers
    only.  A capture without a number is written in full.
    """
    order = F.struct(F.col(number).cast("long").alias("number"), "record_id", "url", "date")
    numbered = F.col(number).isNotNull() & (F.col("payload_bytes") >= revisit_bytes)
    first = (captures.where(numbered).groupBy("payload_digest").agg(F.min(order).alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("payload_digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    part = F.when(numbered, F.pmod(F.xxhash64("record_id"), F.lit(SPREAD)).cast("int"))
    rows = captures.withColumn("part", part).join(first, ["payload_digest", "part"], "left")
    revisit = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    http = F.col("http_headers").isNotNull()
    headers = F.encode(F.concat("http_headers", F.lit(END)), "ISO-8859-1")
    block = F.when(revisit, F.when(http, headers).otherwise(F.lit(b""))).otherwise(F.col("block"))

    def field(name, value, when=None):
        text = F.concat(F.lit(f"{name}: "), value.cast("string"))
        return text if when is None else F.when(when, text)

    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.col("kind"))),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), revisit),
        field("WARC-Refers-To", F.col("first.record_id"), revisit),
        field("WARC-Refers-To-Target-URI", F.col("first.url"), revisit),
        field("WARC-Refers-To-Date", F.col("first.date"), revisit),
        field("Refers-To-Number", F.col("first.number"), revisit), field("Number", F.col(number)),
        field("Payload-Length", F.col("payload_bytes")),
        field("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        field("Content-Length", F.octet_length(block)))
    return rows.select(F.concat(F.encode(head, "UTF-8"), F.lit(END.encode()), block).alias("record"))


def write_warc(records: DataFrame, path: str, file_records: int = 10_000) -> None:
    """Write records as gzipped WARC files of at most ``file_records`` records each."""
    (records.select(F.col("record").cast("string")).write.options(
        lineSep=END, compression="gzip", maxRecordsPerFile=file_records).text(path))


def _read_records(content: bytes | None) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = _stream(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline()) and line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip().lower()] = value.strip()
        yield header, stream.read(int(header["content-length"]))


def _whole(value: str | None) -> int | None:
    return None if value is None else int(value)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in a folder.

    A revisit has no payload of its own, but the length and digest of the one that it
    refers to.  ``intact`` tells whether a payload still has its recorded digest.
    """
    def records(parts):
        for part in parts:
            for content in part["content"]:
                for header, block in _read_records(content):
                    revisit = header["warc-type"] == "revisit"
                    http_headers, payload = _http(block)
                    digest = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    yield (header["warc-record-id"], header["warc-type"], header.get("warc-target-uri"),
                           header["warc-date"], http_headers, None if revisit else payload,
                           _whole(header.get("payload-length")) if revisit else len(payload), digest,
                           None if revisit or digest is None else _digest(payload) == digest,
                           header.get("warc-refers-to"), _whole(header.get("number")), _whole(header.get("refers-to-number")))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(lambda parts: _batches(records(parts), _names(RECORD)), RECORD)


def convert_archives(files: DataFrame, path: str, number_header: str, revisit_bytes: int = 0) -> DataFrame:
    """Write the captures of ARC files as WARC files below ``path`` and read these back.

    ``number_header`` names the HTTP header that numbers the captures.
    """
    pattern = rf"(?im)^{re.escape(number_header)}: *(\d+)"
    captures = read_arc(files)
    number = F.regexp_extract("http_headers", pattern, 1).try_cast("long")
    write_warc(warc_records(captures.withColumn("number", number), "number", revisit_bytes), path)
    return read_warc(files.sparkSession, path)
