"""WARC archives: exact round trips of small pages, odd ones included."""

import base64
import gzip
import hashlib

from kargo.llm import warc


def test_pages_are_read_back(spark, tmp_path):
    html = ["<p>é𝄞</p>\r\n\r\nWARC/1.0\r\n", "", None, "x", "x", "é" * 70_000, "x", "only null id", ""]
    ids = [5, 3, 9, 8, 7, 1, None, None, 3]
    df = spark.createDataFrame([(i, f"http://a/ {i}\n", h, 0) for i, h in zip(ids, html)], "page_id long, url string, html string, again int")
    warc.write_archives(df.repartition(2), str(tmp_path / "in"))
    index = warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = warc.read_records(index).select(warc.page_of(warc.F.col("record_id")).alias("page"), "*", warc.page_of(warc.F.col("refers_to")).alias("first")).collect()
    first = {h: min((i for i, g in zip(ids, html) if (g or "") == h and i is not None), default=None) for h in map(lambda h: h or "", html)}
    want = []
    for i, h in zip(ids, html):
        h = h or ""
        stored = first[h] in (None, i)
        code = base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
        want.append((i, len(h.encode()), code, "response" if stored else "revisit", None if stored else first[h]))
    assert sorted(((r.page, r.payload_bytes, r.payload_digest, r.record_type, r.first) for r in got), key=str) == sorted(want, key=str)
    # The folder is enough to read the records again.
    assert warc.read_records(warc.archive_index(spark, str(tmp_path / "out"))).count() == len(ids)
    # Archives stay valid gzip files as a whole.
    whole = b"".join(gzip.open(p).read() for p in (tmp_path / "out").glob("*.gz"))
    assert whole.count(b"WARC-Type: ") == len(ids)


def test_incomplete_record_is_left_out(spark, tmp_path):
    (tmp_path / "in").mkdir()
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "in" / "cut.gz").write_bytes(gzip.compress(record % 1 + (record % 2)[:-6]))
    assert [r.record_id for r in warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()] == ["<urn:page:1>"]
