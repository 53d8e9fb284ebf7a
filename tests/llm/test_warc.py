import base64
import hashlib
import re

import pytest
import zstandard

from orderflow.llm.warc import BundleReader, open_store, read_records, write_archives


@pytest.fixture(scope="module")
def pages(spark):
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "<p>ü</p>\r\n\r\n" * 500, "<p>a</p>", "<p>n</p>"]
    rows = [(i, f"http://example.com/{i}\n x", h, "-") for i, h in enumerate(html)]
    return spark.createDataFrame([*rows, rows[1], (None, None, "<p>a</p>", "-"), (None, None, "alone", "-")], "page_id long, url string, html string, file string")


@pytest.mark.parametrize("least", [0, 9])
def test_pages_come_back_as_written(spark, scratch, pages, least):
    index = write_archives(pages, f"{scratch}/{least}", min_revisit_bytes=least, frame_bytes=64, bundle_bytes=200)
    rows = read_records(index).collect()
    assert len(rows) == pages.count()
    texts = {r.page_id: (r.html or "").encode() for r in pages.where("page_id is not null").collect()}
    last = {text: i for i, text in sorted(texts.items()) if len(text) >= least}
    for r in rows:
        if r.page_id is None:
            continue
        text = texts[r.page_id]
        first = last.get(text, r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(text), base64.b32encode(hashlib.sha1(text).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert (r.payload and bytes(r.payload) or b"") == (text if first == r.page_id else b"")


def test_bundles_are_ordinary_zstandard_files(spark, scratch, pages):
    index = write_archives(pages, f"{scratch}/all", frame_bytes=100)
    found = 0
    for (name,) in index.select("file").distinct().collect():
        store, path = open_store(name)
        with zstandard.ZstdDecompressor().stream_reader(store.open_input_stream(path, compression=None), read_across_frames=True) as whole:
            found += len(re.findall(rb"^WARC/1\.1\r\n", whole.read(), re.M))
        assert len(BundleReader(name).starts) > 1
    assert found == pages.count()


def test_no_pages(spark, scratch, pages):
    assert read_records(write_archives(pages.limit(0), f"{scratch}/none")).count() == 0
