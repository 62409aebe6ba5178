"""Converts legacy web archives (ARC, versions 1 and 2) to WARC, and reads WARC files.

An ARC file starts with a version block; each record has one header line and
as many bytes as that line declares. The converter derives what WARC asks for
and ARC lacks: record identifiers, timestamps, record types and digests. Of
records with equal payloads one keeps it, and the others are written as
revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.staging import shared_folder, stage

# Fields of a record's header line, by archive version.
ARC_FIELDS = {
    "1": ("url", "address", "date", "content_type", "length"),
    "2": ("url", "address", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD = "archive string, place long, url string, address string, date string, head binary, payload binary, payload_digest string"
READ_RECORD = "record_id string, record_type string, url string, head binary, payload_bytes long, payload_digest string, refers_to_id string"
# Payloads below this many bytes are written in full each time.
MIN_SHARED_BYTES = 1000
RECORDS_PER_FILE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arc_records(content: bytes) -> Iterator[tuple[int, dict, bytes]]:
    """Place, header fields and block of each record after the version block.

    A header line that doesn't have its version's fields, or a length beyond
    the file's end, raises ``ValueError``: what follows can't be found.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, None
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        parts = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip("\r").split(" ")
        length = int(parts[-1]) if end >= 0 and parts[-1].isdigit() else -1
        if length < 0 or end + 1 + length > len(content) or fields and len(parts) != len(fields):
            raise ValueError(f"broken record at byte {at}")
        block = content[end + 1 : end + 1 + length]
        if fields is None:
            fields = ARC_FIELDS[block.split(b" ", 1)[0].decode()]
        else:
            yield at, dict(zip(fields, parts)), block
        at = end + 1 + length


def split_response(block: bytes) -> tuple[bytes, bytes]:
    """Head (with its empty line) and payload of an HTTP response; a block that is none is all payload."""
    found = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[: found.end()], block[found.end() :]) if found else (b"", block)


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of archives given as ``path`` and ``content``, as Spark's binaryFile reader returns them."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for place, fields, block in arc_records(content.as_py()):
                    head, payload = split_response(block)
                    rows.append((path, place, fields["url"], fields["address"], fields["date"], head, payload, hashlib.sha1(payload).hexdigest()))
                yield batch_of(rows, RECORD)

    return archives.select("path", "content").mapInArrow(parse, RECORD)


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def record_id(archive: Column, place: Column) -> Column:
    """A record's identifier, the same each time the archive is converted."""
    digest = F.md5(F.concat_ws(":", archive, place.cast("string")))
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))


def mark_revisits(records: DataFrame, rank: Column) -> DataFrame:
    """Adds ``record_id`` and, for revisits, ``original_id``: of equal payloads, the record with the highest rank keeps it."""
    named = records.withColumns({"record_id": record_id(F.col("archive"), F.col("place")), "rank": rank})
    shared = named.where(F.length("payload") >= MIN_SHARED_BYTES).groupBy("payload_digest").agg(
        F.max(F.struct("rank", "record_id")).alias("original"), F.count("*").alias("copies")
    ).where("copies > 1").select(F.col("payload_digest").alias("shared_digest"), F.col("original.record_id").alias("original_id"))
    joined = named.join(shared, (F.col("payload_digest") == F.col("shared_digest")) & (F.length("payload") >= MIN_SHARED_BYTES), "left")
    return joined.withColumn("original_id", F.nullif("original_id", F.col("record_id"))).drop("shared_digest", "rank")


def warc_record(records: DataFrame) -> DataFrame:
    """Each record as one text value, without the two empty lines that end it."""
    revisit = F.col("original_id").isNotNull()
    time = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    length = F.length("head") + F.when(revisit, 0).otherwise(F.length("payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(F.length("head") > 0, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))), line("WARC-Date", time),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("address")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<"), F.col("original_id"), F.lit(">"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.when(F.length("head") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", length.cast("string")), F.lit("\r\n"),
    )
    # Text keeps the bytes of a payload as they are, whatever their encoding.
    body = F.concat(F.col("head"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    return records.select(F.concat(header.cast("binary"), body).cast("string").alias("value"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Writes marked records as compressed WARC files."""
    warc_record(records).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def warc_records(content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields, named in lower case, and block of each record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        at = end + 4 + int(fields["content-length"])
        yield fields, content[end + 4 : at]
        at += 4


def read_warc(files: DataFrame) -> DataFrame:
    """The records of WARC files given as ``content``. A revisit has no payload of its own: its size is null."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = content.as_py()
                rows = []
                for fields, block in warc_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    head, payload = split_response(block)
                    whole = fields["warc-type"] != "revisit"
                    digest = hashlib.sha1(payload).hexdigest() if whole else fields["warc-payload-digest"].removeprefix("sha1:")
                    refers = fields.get("warc-refers-to", "").strip("<>") or None
                    kind = "revisit" if not whole else "response"
                    rows.append((fields["warc-record-id"].strip("<>"), kind, fields["warc-target-uri"], head, len(payload) if whole else None, digest, refers))
                yield batch_of(rows, READ_RECORD)

    return files.select("content").mapInArrow(parse, READ_RECORD)


def head_field(name: str) -> Column:
    """A field of a record's HTTP head, or null."""
    return F.nullif(F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def convert(archives: DataFrame, rank: Column) -> DataFrame:
    """Converts ARC archives to WARC files in shared storage and returns the records read back from them."""
    spark = archives.sparkSession
    folder = shared_folder(spark, "warc")
    write_warc(mark_revisits(read_arc(archives), rank), folder)
    return read_warc(spark.read.format("binaryFile").load(folder))


def page_records(archives: DataFrame, page: str) -> DataFrame:
    """Each archived page's record after conversion; ``page`` names the HTTP field that holds a page's number.

    Revisits get the size of the payload they refer to, and the number of its page.
    """
    # Stored without the payloads, so that the files are parsed once.
    read = stage(convert(archives, head_field(page).cast("long")).withColumn("page_id", head_field(page).cast("long")).drop("head"), "page-records")
    originals = read.where("record_type = 'response'").select(
        F.col("record_id").alias("original_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes")
    )
    joined = read.join(originals, F.col("refers_to_id") == F.col("original_id"), "left")
    return joined.select("page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
