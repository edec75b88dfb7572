import base64
import gzip
import hashlib
import os

import pytest

from salesmetrics.llm import queries, warc

# Made-up pages; one holds text that looks like an archive record.
PAGES = [(1, "http://a.example/", "<p>same</p>"), (2, "http://b.example/", "<p>same</p>"), (3, None, None), (4, "x\r\ny: z", ""),
         (5, "u", "WARC/1.1\r\nContent-Length: 9\r\n\r\né\r\n\r\n\0"), (6, "u", "long " * 4_000_000), (7, "u", "<p>same</p>")]


@pytest.fixture
def pages(spark, tmp_path):
    spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int").repartition(2).write.parquet(
        f"{tmp_path}/pages.parquet")
    return str(tmp_path)


def test_pages_come_back_from_their_archives(spark, pages):
    first, want = {}, set()
    for page, _, html in PAGES:
        payload = (html or "").encode()
        original = first.setdefault(payload, page)
        want.add((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                  "response" if original == page else "revisit", None if original == page else original))
    assert {tuple(r) for r in queries.archived_pages(spark, pages).collect()} == want


def test_normalised_archives_are_gzip_members_at_the_indexed_places(spark, pages, tmp_path):
    table = spark.read.parquet(f"{pages}/pages.parquet")
    warc.write_archives(table, f"{tmp_path}/one")
    warc.normalise(spark, f"{tmp_path}/one", f"{tmp_path}/two")
    index = warc.index_archives(spark, f"{tmp_path}/two").collect()
    assert len(index) == len(PAGES)
    whole = lambda folder: b"".join(sorted(gzip.open(os.path.join(folder, f)).read() for f in os.listdir(folder)
                                           if f.startswith("part-")))
    assert whole(f"{tmp_path}/one") == whole(f"{tmp_path}/two")
    for row in index:
        with open(row.file.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            record = gzip.decompress(file.read(row.length))
        assert record.startswith(b"WARC/1.1\r\n") and f"WARC-Record-ID: {row.record_id}\r\n".encode() in record
    one = spark.createDataFrame([r for r in index if r.record_id == "<urn:page:5>"])
    assert [bytes(r.payload).decode() for r in warc.read_records(spark, f"{tmp_path}/two", one).collect()] == [PAGES[4][2]]


def test_small_payloads_are_never_revisits(spark, pages):
    table = spark.read.parquet(f"{pages}/pages.parquet")
    records = warc.archive_records(table, min_revisit_bytes=5).where("value like '%WARC-Type: revisit%'")
    assert records.count() == 2


def test_broken_archive_is_an_error():
    whole = gzip.compress(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    assert len(list(warc._records(memoryview(whole)))) == 1
    for broken in (whole[:-9], gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"), gzip.compress(b"text\r\n\r\n")):
        with pytest.raises((ValueError, OSError)):
            list(warc._records(memoryview(broken)))
