import io
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from bidflow.llm import web_archive as W
from bidflow.session import fresh_dir

BODY = "<p>" + "text " * 40 + "</p>"
PAGES = [
    (7, "http://a/", BODY, "x"), (3, "http://b/?q=ä b\r\nX: y", BODY, "x"), (9, None, BODY, "x"), (4, "http://c/", None, "x"), (5, "http://c/", "", "x"),
    (-2, "http://d/", "short", None), (8, "http://d/", "short", None), (3, "http://b/", BODY, "x"), (None, "http://e/", BODY, "x"), (11, "http://f/", "\r\n\r\n" * 100_000, "x"),
]


@pytest.fixture(scope="module")
def archived(spark):
    folder = fresh_dir(spark, "archives")
    pages = spark.createDataFrame(PAGES, "page_id int, url string, html string, digest string")
    return folder, W.write_archives(pages.repartition(3), folder)


def test_pages_come_back_whole(archived):
    folder, index = archived
    records = W.read_records(index, folder)
    got = sorted(((r.page_id, r.record_type, r.refers_to) for r in records.collect()), key=str)
    revisits = {7: 3, 9: 3, None: 3}
    assert got == sorted(((p, "revisit" if p in revisits else "response", revisits.get(p)) for p, *_ in PAGES), key=str)
    full = W.resolve_revisits(records).withColumn("sha", F.sha2("payload", 256)).collect()
    assert sorted((str(r.page_id), bytes(r.payload)) for r in full) == sorted((str(p), (html or "").encode()) for p, _, html, _ in PAGES)
    assert all(r.sha == r.payload_digest and len(r.payload) == r.payload_bytes for r in full)


def test_one_page_is_found_by_its_id(archived):
    folder, index = archived
    (record,) = W.read_records(index.filter("page_id = -2"), folder).collect()
    assert (record.url, bytes(record.payload)) == ("http://d/", b"short")


def test_frames_stand_alone_and_the_whole_file_is_plain_warc():
    random.seed(1)
    records = [W.format_record(i, "http://a/", random.randbytes(random.choice([0, 10, 300_000, 3_000_000])), "0", None, "2026-01-01T00:00:00Z") for i in range(20)]
    out = io.BytesIO()
    out.close = lambda: None
    writer = W.ArchiveWriter(out)
    places = [writer.add(r) for r in records]
    writer.close()
    data = out.getvalue()
    # a decoder without knowledge of the seek table skips it
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"".join(records)

    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    reader = W.ArchiveReader(File(data))
    assert len(reader.places) > 5
    for (frame, at), record in reversed(list(zip(places, records))):
        assert reader.frame(frame)[at : at + len(record)] == record


def test_damage_is_noticed():
    record = W.format_record(1, None, b"payload", "0" * 64, None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        W.parse_record(record)


def test_ids_survive_the_record_id():
    for page in (0, 1, -1, 2**63 - 1, -(2**63), None):
        assert W._page_id(W.record_id(page)) == page


def test_no_pages(spark):
    folder = fresh_dir(spark, "archives")
    index = W.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert W.read_records(index, folder).collect() == []
