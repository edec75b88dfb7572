"""Web archives: writing pages as WARC records, normalising archives, and reading records by offset.

``write_archives`` stores records with Spark's text writer, one gzip stream
per file.  Such a file can only be read from its start.  ``normalise``
inflates each file once and rewrites it with a gzip member per record, the
form that archive tools expect; ``index_archives`` lists where every member
lies, and ``read_records`` inflates just the members that an index names.

All files go through Spark's readers and writers, so they can lie in any
store that Spark reaches, and a task that is run again leaves no half file.
A file is held in one task's memory in its compressed form, so it must stay
below 2 GB; of its records, one at a time is held inflated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_RECORDS = 5_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP = 31
_BLOCK = 1 << 16
# A gzip member of no bytes.  Like that of every member below 16 MB, its last byte is zero.
_EMPTY_MEMBER = zlib.compress(b"", wbits=_GZIP)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string or binary column: four digits from every five of hex."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """One header line; none for a null value.  Control characters would end the line and become blanks."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def archive_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """One WARC record (column value, without its last line feed) per row of ``pages`` (page_id, url, html).

    The payload is the html in UTF-8, empty for null.  Among equal payloads
    of at least ``min_revisit_bytes`` bytes, the one with the smallest
    page_id is a response; the others become revisit records that refer to
    it and leave the payload out.  Only ids and digests are shuffled to find
    equal payloads, with partial minima inside the scan tasks.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload).alias("digest")).where(
        F.octet_length(payload) >= min_revisit_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    revisits = (digests.join(first.where("first_id < last_id"), "digest").where("page_id > first_id")
                .select(F.col("page_id").alias("_id"), "first_id").distinct())
    # Sorted on both sides whatever the size, so memory doesn't depend on the number of revisits.
    linked = pages.select("page_id", "url", "html").join(
        revisits.hint("merge"), F.col("page_id") == F.col("_id"), "left")
    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    return linked.select(F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(urn(F.col("page_id")), F.lit("<urn:page:>"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(payload))),
        _header("WARC-Refers-To", urn(F.col("first_id"))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block, F.lit("\r\n\r")).alias("value"))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   file_records: int = FILE_RECORDS) -> None:
    """Write ``pages`` to new files in ``folder``, each a single gzip stream of WARC records."""
    (archive_records(pages, min_revisit_bytes).write.option("compression", "gzip").option("lineSep", "\n")
     .option("maxRecordsPerFile", file_records).text(folder))


def _inflated(content: memoryview) -> Iterator[tuple[int, bytes, bool]]:
    """Inflated blocks of a gzip file with where their member begins and whether it ends there."""
    start = at = 0
    member = zlib.decompressobj(_GZIP)
    while at < len(content):
        block = content[at:at + _BLOCK]
        data = member.decompress(block)
        at += len(block) - len(member.unused_data)
        yield start, data, member.eof
        if member.eof:
            start, member = at, zlib.decompressobj(_GZIP)
    if at > start:
        raise ValueError("archive ends inside a gzip member")


def split_record(data: bytes | bytearray) -> tuple[dict[str, str], int, int] | None:
    """Headers, first byte of the block, and end of the first record in ``data``; None if it isn't whole."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        return None
    version, *lines = bytes(data[:end]).decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no WARC record where one should begin: {version[:40]!r}")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    close = end + 4 + int(headers["content-length"]) + 4
    return (headers, end + 4, close) if close <= len(data) else None


def _records(content: memoryview) -> Iterator[bytes]:
    """The records of an archive in order, whatever gzip members they are spread over."""
    held, needed = bytearray(), 0
    for _, data, _ in _inflated(content):
        held += data
        while len(held) >= needed and (found := split_record(held)):
            yield bytes(held[:found[2]])
            del held[:found[2]]
            needed = 0
        if len(held) > _BLOCK:  # look again only when a long record may be whole
            needed = len(held) * 5 // 4
    while held and (found := split_record(held)):
        yield bytes(held[:found[2]])
        del held[:found[2]]
    if held:
        raise ValueError("archive ends inside a record")


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives in ``source`` to new files in ``target`` with one gzip member per record.

    Spark's text writer ends every row with a separator.  All members end in
    a zero byte (an empty member is added to those of 16 MB or more, which
    might not), so rows leave that byte out and the separator supplies it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                members, size = [], 0
                for record in _records(memoryview(content.as_buffer())):
                    member = zlib.compress(record, wbits=_GZIP)
                    members.append((member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1])
                    size += len(member)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])
                        members, size = [], 0
                if members:
                    yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    archives = spark.read.format("binaryFile").load(source).select("content")
    (archives.mapInArrow(run, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(target))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(file, offset, length, record_id, record_type) of every member of the normalised archives in ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, head, at = [], b"", 0
                content = memoryview(content.as_buffer())
                for start, data, ends in _inflated(content):
                    head = head + data if len(head) < _BLOCK else head
                    if ends and head:
                        if rows:
                            rows[-1][2] = start - rows[-1][1]
                        lines = head[:head.index(b"\r\n\r\n")].decode("utf-8", "replace").split("\r\n")[1:]
                        named = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
                        rows.append([path, start, 0, named.get("warc-record-id"), named.get("warc-type")])
                    if ends:
                        head = b""
                if rows:
                    rows[-1][2] = len(content) - rows[-1][1]
                    yield pa.RecordBatch.from_pydict(dict(zip(
                        ("file", "offset", "length", "record_id", "record_type"), map(list, zip(*rows)))))

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(
        run, "file string, offset long, length long, record_id string, record_type string")


def read_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """The records of the archives in ``folder``, or those alone that ``index`` names.

    With an index, each record is inflated from its own place and the rest of
    a file is passed over; without one, files are read from start to end.

    Columns: record_id, record_type, target_uri, payload_digest (bare),
    refers_to (a record id, null but for revisits), payload_bytes and payload
    (the HTTP body; null for revisits, whose bytes are those of the record
    they refer to).
    """
    names = ["record_id", "record_type", "target_uri", "payload_digest", "refers_to", "payload_bytes", "payload"]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column(0), batch.column(1).to_pylist()):
                content, rows = memoryview(content.as_buffer()), []
                members = _records(content) if places is None else (
                    zlib.decompress(content[x["offset"]:x["offset"] + x["length"]], wbits=_GZIP) for x in places)
                for member in members:
                    headers, block, end = split_record(member)
                    http, _, body = member[block:end - 4].partition(b"\r\n\r\n")
                    said = next((int(x.split(b":")[1]) for x in http.split(b"\r\n")
                                 if x.lower().startswith(b"content-length:")), len(body))
                    revisit = headers["warc-type"] == "revisit"
                    rows.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"),
                                 headers.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 headers.get("warc-refers-to"), said if revisit else len(body),
                                 None if revisit else body))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)

    schema = ("record_id string, record_type string, target_uri string, payload_digest string, "
              "refers_to string, payload_bytes long, payload binary")
    if index is None:
        return (spark.read.format("binaryFile").load(folder)
                .select("content", F.lit(None).cast("array<struct<offset: long, length: long>>")).mapInArrow(run, schema))
    places = index.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.join(places, files["path"] == places["file"]).select("content", "places").mapInArrow(
        run, schema)
