"""Web archives (WARC): a writer that stores equal payloads once and a reader that salvages damaged files.

The reader checks every record. After a failed check it looks for the next place
where a valid record starts (a compressed member, or a version line), goes on from
there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import with_row_key
from quarry.session import read_table, run_folder

END = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
MEMBER = b"\x1f\x8b\x08"


@dataclass
class Record:
    """One record: its place in the file, header fields by lower-case name, and payload."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes
    payload_bytes: int


class Damaged(ValueError):
    """A record that fails a check."""


def named_fields(lines: bytes) -> dict[str, str]:
    """Header lines as a dictionary; names in lower case."""
    pairs = (x.partition(b":") for x in lines.split(b"\r\n") if b":" in x)
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def record_at(data: bytes, start: int) -> Record:
    """The record whose version line is at ``start``; raises Damaged."""
    if not VERSION.match(data, start):
        raise Damaged("no version line")
    head = data.find(END, start)
    if head < 0:
        raise Damaged("header without end")
    fields = named_fields(data[start:head])
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no content length")
    body = head + len(END)
    end = body + int(fields["content-length"])
    if data[end : end + len(END)] != END:
        raise Damaged("content of another length")
    content, size = data[body:end], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, content = content.partition(END)
        size = named_fields(http).get("content-length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if fields.get("warc-type") != "revisit" and len(digest) == 64 and sha256(content).hexdigest() != digest:
        raise Damaged("payload of another digest")
    return Record(start, end + len(END) - start, fields, content, int(size) if size else len(content))


def plain_records(data: bytes) -> Iterator[Record | tuple[int, int, str]]:
    """``salvage`` for bytes that aren't compressed."""
    at, lost, problem = 0, None, ""
    while 0 <= at < len(data):
        try:
            record = record_at(data, at)
        except Damaged as error:
            if lost is None:
                lost, problem = at, str(error)
            found = VERSION.search(data, at + 1)
            at = found.start() if found else -1
            continue
        if lost is not None:
            yield lost, at - lost, problem
            lost = None
        yield record
        at += record.length
    if lost is not None:
        yield lost, len(data) - lost, problem


def inflated(data: bytes, start: int) -> tuple[bytes, int | None]:
    """What the compressed member at ``start`` holds up to any damage, and its end, or None where damaged."""
    reader, parts, at, step = zlib.decompressobj(31), [], start, 1 << 16
    while at < len(data) and step:
        before = reader.copy()
        try:
            parts.append(reader.decompress(data[at : at + step]))
        except zlib.error:  # a failed call gives nothing back: go up to the damage in smaller steps
            reader, step = before, step >> 8
            continue
        at = min(at + step, len(data))
        if reader.eof:
            return b"".join(parts), at - len(reader.unused_data)
    return b"".join(parts), None


def salvage(data: bytes) -> Iterator[Record | tuple[int, int, str]]:
    """The valid records of an archive and its gaps ``(offset, length, problem)``, in order.

    A compressed archive has one or more members with one or more records each;
    offsets and lengths are then those of members, and records in front of the
    damage in a member are kept.
    """
    if not data.startswith(MEMBER) and (VERSION.search(data) or MEMBER not in data):
        yield from plain_records(data)
        return
    at, lost = 0, None
    while at < len(data):
        content, end = inflated(data, at)
        after = end or data.find(MEMBER, at + 1)
        after = after if after > 0 else len(data)
        if end and lost is not None:
            yield lost, at - lost, "broken compression"
            lost = None
        for x in plain_records(content):
            if isinstance(x, Record):
                yield replace(x, offset=at, length=after - at)
            elif end:
                yield at, after - at, x[2]
        if not end and lost is None:
            lost = at
        at = after
    if lost is not None:
        yield lost, len(data) - lost, "broken compression"


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record or gap of the archives below ``path``.

    Gaps have a ``problem`` and null in the columns of records. ``payload`` is null
    if ``payloads`` is false. Each file is read whole by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for x in salvage(content.as_py()):
                    if isinstance(x, tuple):
                        rows.append({"offset": x[0], "length": x[1], "problem": x[2]})
                        continue
                    kind, digest = x.fields.get("warc-type"), x.fields.get("warc-payload-digest", "")
                    rows.append(
                        {
                            "offset": x.offset,
                            "length": x.length,
                            "record_id": x.fields.get("warc-record-id"),
                            "record_type": kind,
                            "refers_to": x.fields.get("warc-refers-to"),
                            "payload_bytes": x.payload_bytes,
                            "payload_digest": digest.removeprefix("sha256:") or sha256(x.payload).hexdigest(),
                            "payload": x.payload if payloads else None,
                        }
                    )
                for start in range(0, len(rows), 1000):
                    part = [{"file": file.as_py()} | r for r in rows[start : start + 1000]]
                    yield pa.RecordBatch.from_pylist(part, schema)

    text, number = pa.string(), pa.int64()
    names = ["file", "offset", "length", "problem", "record_id", "record_type", "refers_to", "payload_bytes"]
    kinds = [text, number, number, text, text, text, text, number]
    schema = pa.schema([*zip(names, kinds, strict=True), ("payload_digest", text), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        read,
        "file string, offset long, length long, problem string, record_id string, record_type string, "
        "refers_to string, payload_bytes long, payload_digest string, payload binary",
    )


def member(record: bytes) -> bytes:
    """``record`` as a gzip member whose last byte is 0.

    That byte is the highest one of the record's size. From 16 MB on it can be
    another one; an empty member then follows.
    """
    packed = gzip.compress(record, 6, mtime=0)
    return packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, least: int = 100, file_bytes: int = 16_000_000) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into compressed archives below ``path``.

    Each record is a gzip member of its own, so damage to one leaves the others readable.
    Of rows with equal html of ``least`` bytes or more, the one with the smallest
    page_id (nulls last) is a response; the others are revisits that name it. A null html
    counts as empty. Files hold about ``file_bytes`` before compression, by the mean size of a record.
    """
    keyed = with_row_key(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")), "row")
    size, digest = F.octet_length("html"), F.sha2(F.col("html").cast("binary"), 256)
    rows = keyed.select("*", size.alias("size"), digest.alias("digest"))
    rank = F.struct(F.col("page_id").isNull().alias("none"), "page_id", "row")
    firsts = rows.where(F.col("size") >= least).groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = firsts.where("n > 1").select("digest", F.col("first.page_id").alias("of"), F.col("first.row").alias("of_row"))
    known = rows.join(firsts, "digest", "left")
    again = F.col("of_row") != F.col("row")
    name = lambda page, row: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.md5(row), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        name(F.col("page_id"), F.col("row")),
        F.when(
            again,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                name(F.col("of"), F.col("of_row")),
            ),
        ).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20"),
        F.lit("\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit("\r\n\r\n"),
        block,
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [member(x.as_py())[:-1] for x in batch["value"]]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])

    members = known.select(F.concat(record, F.lit("\r\n\r\n")).cast("binary").alias("value")).mapInArrow(compress, "value binary")
    mean = pages.agg(F.avg(F.octet_length(F.coalesce("html", F.lit(""))))).first()[0] or 0
    # The text writer puts a separator behind each row and takes no empty one: it is the last byte of each member.
    writer = members.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("compression", "none")
    writer.option("maxRecordsPerFile", int(file_bytes / (mean + 600)) + 1).text(path)


def without_gaps(rows: DataFrame) -> DataFrame:
    """``rows`` of ``read_archives``; reading them fails where one is a gap."""
    message = F.concat(F.lit("gap in "), "file", F.lit(" at "), F.col("offset").cast("string"), F.lit(": "), "problem")
    return rows.where(F.when(F.col("problem").isNull(), True).otherwise(F.raise_error(message).cast("boolean")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into archives, then return what reading them back gives for each page; a gap is an error."""
    folder = run_folder(spark, "llm/warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    page = lambda field: F.regexp_extract(field, r"^<urn:page:(-?\d*):", 1).try_cast("long")
    return without_gaps(read_archives(spark, f"{folder}/part-*", payloads=False)).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
