"""Pages archived as WARC records and read back."""

from __future__ import annotations

import hashlib
import io
import random

import pytest
import zstandard

from snaplake.llm.web_archive import archived_pages, parse, read_archive, read_page, write_archive


def expected(pages: list[tuple]) -> list[tuple]:
    last: dict = {}
    for page_id, html in pages:
        if page_id is not None:
            last[html or ""] = max(page_id, last.get(html or "", page_id))
    out = []
    for page_id, html in pages:
        data = (html or "").encode()
        source = last.get(html or "") if len(data) >= 1000 and page_id is not None else page_id
        again = source != page_id
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response",
                    source if again else None))
    return sorted(out, key=repr)


@pytest.fixture
def pages() -> list[tuple]:
    """Made-up pages: null, empty, long, at the limit in bytes or signs, line ends, copies."""
    rng = random.Random(5)
    texts = [None, "", "x" * 999, "x" * 1000, "é" * 500, "é" * 499 + "x", "\r\n\r\nWARC/1.1\r\n" * 90, "y" * 3_000_000]
    rows = [(i, f"http://a.example/{i}", rng.choice(texts[:7] + [f"<p>{i}</p>" * 200])) for i in range(300)]
    return [*rows, (300, None, texts[7]), (301, "http://b.example/a b\r\nX: 1 é", texts[7]), (None, "", texts[3]),
            (17, "http://c.example/", texts[3]), (299, "again", texts[4]), (299, "again", texts[4])]


def test_reads_back_what_was_written(spark, workspace, pages):
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id int, url string, html string, digest int")
    index = write_archive(frame.repartition(3), workspace, frame_bytes=20_000, bundle_bytes=2_000)
    rows = read_archive(index, workspace).collect()
    assert index.select("bundle").distinct().count() > 3
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=repr)
    assert got == expected([(p[0], p[2]) for p in pages])
    assert {r.html for r in rows if r.record_type == "response"} == {p[2] or "" for p in pages}
    html = {p[0]: p[2] or "" for p in pages}
    assert all(read_page(index, workspace, i) == html[i] for i in (0, 5, 300, 301))


def test_bundle_is_plain_warc_to_other_tools(spark, workspace, pages):
    frame = spark.createDataFrame(pages[:50], "page_id long, url string, html string").coalesce(1)
    index = write_archive(frame, workspace)
    data = b""
    for name in {r.bundle for r in index.collect()}:
        with open(f"{workspace}/{name}", "rb") as f:
            data += zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert len([*parse(data)]) == 50


def test_every_page_of_a_folder(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "html").collect()
    report = archived_pages(spark, base)
    assert report.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, report.collect()), key=repr) == expected([tuple(r) for r in rows])


def test_no_pages(spark, workspace):
    index = write_archive(spark.createDataFrame([], "page_id long, url string, html string"), workspace)
    assert read_archive(index, workspace).collect() == []
