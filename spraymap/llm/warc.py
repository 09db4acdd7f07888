"""Web archives (WARC 1.1): writing pages with revisit records, and reading records back.

A payload may hold anything, also what looks like the start of a record. Only a
reader that follows the records from the start of a file, by their lengths, can tell.
So one task reads a file, as a stream: Spark cuts it at the version lines and hands
over one batch of rows after the other, never the whole file.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spraymap.session import ship_package, written

VERSION = "WARC/1.1\r\n"
#: Fields of record headers that the reader returns, by column.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "declared_digest": "WARC-Payload-Digest",
}
RECORDS_SCHEMA = (
    "file string, offset bigint, next_offset bigint, " + ", ".join(f"{c} string" for c in FIELDS)
    + ", payload_bytes bigint, payload_digest string"
)


def _lines(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def write_pages(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 100) -> None:
    """Writes each row of ``pages`` (page_id, url, html, any other columns) as a record of gzipped archives at ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the
    smallest page_id is a response and the others are revisits of it, without
    payload. A null html counts as empty, a null url as an empty address; line
    ends in an address are escaped. A page without page_id gets a random record id.
    ``date`` is the capture time (2025-01-31T00:00:00Z).
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumns({"size": F.octet_length("html"), "digest": F.sha2("html", 256)})
    groups = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    shared = groups.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    # The table lets Spark split the rows of a payload that a large part of the pages share.
    rows = rows.join(written(shared, "shared-payloads"), "digest", "left")

    is_revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    record_id = F.coalesce(_lines("page:", F.col("page_id").cast("string")), _lines("uuid:", F.uuid()))
    http = _lines(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
        F.col("size").cast("string"), "\r\n\r\n",
    )
    block_size = F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("size"))
    record = _lines(
        VERSION + "WARC-Type: ", F.when(is_revisit, "revisit").otherwise("response"),
        "\r\nWARC-Record-ID: <urn:", record_id,
        f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: ", F.col("url"),
        "\r\nWARC-Payload-Digest: sha256:", F.col("digest"),
        F.when(is_revisit, _lines(
            "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            "\r\nWARC-Refers-To: <urn:page:", F.col("first").cast("string"), ">",
        )).otherwise(""),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ", block_size.cast("string"),
        "\r\n\r\n", http, F.when(is_revisit, "").otherwise(F.col("html")),
    )
    rows.select(record).write.option("lineSep", "\r\n\r\n").text(path, compression="gzip")


_NAMES = {name.lower().encode(): column for column, name in FIELDS.items()}
_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r?$")
#: Bytes of a payload that are read at a time.
_PART = 1 << 20
#: Files that Spark cannot split, so that their rows come in order to one task.
_STREAMED = r"\.(gz|deflate|lz4|snappy|zst)$"


class _Parts(io.RawIOBase):
    """The parts of a file, to be read like the file."""

    def __init__(self, parts: Iterator[bytes]) -> None:
        self.parts, self.left = parts, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self.left:
            self.left = memoryview(next(self.parts, b""))
        size = min(len(buffer), len(self.left))
        buffer[:size], self.left = self.left[:size], self.left[size:]
        return size


def _header(file: io.BufferedReader) -> bytes | None:
    """The lines up to the next empty one, with that; None if the file ends before."""
    lines = []
    while (line := file.readline()).endswith(b"\n"):
        lines.append(line)
        if line == b"\r\n":
            return b"".join(lines)
    return None


def _block(file: io.BufferedReader, length: int) -> tuple[bytes, int, str] | None:
    """A block's HTTP header, and size and SHA-256 of the payload after it; None if the file ends before.

    A block without an empty line is all payload.
    """
    http, payload, size = b"", None, 0
    while length:
        if not (part := file.read(min(length, _PART))):
            return None
        length -= len(part)
        if payload is None:
            http += part
            if (end := http.find(b"\r\n\r\n")) < 0:
                continue
            http, part, payload = http[: end + 4], http[end + 4 :], hashlib.sha256()
        payload.update(part)
        size += len(part)
    if payload is None:
        return http, len(http), hashlib.sha256(http).hexdigest()
    return http, size, payload.hexdigest()


def parse_records(file: io.BufferedReader) -> Iterator[dict]:
    """The records of an archive in turn, up to its end or the first damaged record."""
    offset = 0
    while file.readline() == VERSION.encode():
        head = _header(file)
        if not head or not (length := _LENGTH.search(head)) or not (block := _block(file, int(length[1]))):
            return
        next_offset = offset + len(VERSION) + len(head) + int(length[1]) + 4
        row = dict.fromkeys(FIELDS) | {"offset": offset, "next_offset": next_offset}
        for line in head.split(b"\r\n"):
            name, _, value = line.partition(b":")
            if column := _NAMES.get(name.strip().lower()):
                row[column] = value.strip().decode(errors="replace")
        http, row["payload_bytes"], row["payload_digest"] = block
        if row["record_type"] == "revisit":  # what the record doesn't repeat, its header tells
            declared = _LENGTH.search(http)
            row["payload_bytes"] = int(declared[1]) if declared else None
            row["payload_digest"] = (row["declared_digest"] or "").rpartition(":")[2] or None
        yield row
        file.read(4)
        offset = next_offset


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Each file's name with its next rows, and the version line that Spark took out before each of them."""
    for batch in batches:
        files, start = pc.run_end_encode(batch.column("file")), 0
        for file, end in zip(files.values.to_pylist(), files.run_ends.to_pylist()):
            rows = batch.column("content").slice(start, end - start).to_pylist()
            yield file, VERSION.encode().join([b"", *rows])
            start = end


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives at ``path`` (plain or compressed by file) that are reached from a file's start.

    Returns the file, the offsets of the record and of the next, the header
    fields of FIELDS, and size and SHA-256 (hexadecimal) of the payload; a
    revisit record has those of the payload that it stands for. One task reads a
    file. Compressed files may have any size; a plain one must fit in memory, as
    Spark would split it otherwise. What follows a damaged record is left out.
    """
    ship_package(spark)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"bigint": pa.int64(), "string": pa.string()}
        schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, RECORDS_SCHEMA.split(", "))])
        for name, runs in groupby(_runs(batches), key=lambda run: run[0]):
            file = io.BufferedReader(_Parts(rows for _, rows in runs), _PART)
            file.read(len(VERSION))  # nothing was taken out before the first row
            for rows in batched(parse_records(file), 1000):
                yield pa.RecordBatch.from_pylist([{"file": name, **row} for row in rows], schema)

    def content(is_streamed: bool, **how) -> DataFrame:
        name = F.col("_metadata.file_name")
        return spark.read.text(path, **how).where(name.rlike(_STREAMED) == is_streamed).select(
            F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("content")
        )

    files = content(True, lineSep=VERSION).union(content(False, wholetext=True))
    return files.mapInArrow(scan, RECORDS_SCHEMA)
