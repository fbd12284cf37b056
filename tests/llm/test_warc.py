import hashlib
import io
import gzip

import pytest

from kestrel.llm import warc
from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table


def archive(spark, pages):
    target = scratch_path(spark, "warc-test")
    streams = stage_table(warc.write_archives(warc.mark_revisits(pages), f"{target}/a"), f"{target}/b")
    return warc.read_archives(stage_table(warc.normalise_archives(streams, f"{target}/c"), f"{target}/d"))


def test_round_trip_and_revisits(spark):
    long = "é" * 60  # 120 bytes
    htmls = {7: long, 3: long, 9: long, 1: "short", 2: "short", 4: None, 5: "", 6: "x\r\n\r\ny" * 50_000}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i}\n", h, "x") for i, h in htmls.items()],
                                  "page_id long, url string, html string, digest string")
    rows = {int(r.record_id.rpartition(":")[2]): r for r in archive(spark, pages).collect()}
    assert rows.keys() == htmls.keys()
    for i, html in htmls.items():
        payload = (html or "").encode()
        revisit = i in (7, 9)
        assert rows[i].payload_digest == hashlib.sha256(payload).hexdigest() and rows[i].payload_bytes == len(payload)
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", "urn:page:3") if revisit else ("response", None))
        assert rows[i].payload == (None if revisit else payload)


def test_no_pages(spark):
    assert archive(spark, spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_cut_off_archive_is_an_error():
    data = gzip.compress(warc.record_bytes("urn:page:1", None, b"x" * 5000, None, "1970-01-01T00:00:00Z"))
    assert len(list(warc.split_records(warc.inflate(io.BytesIO(data + data))))) == 2
    with pytest.raises(EOFError):
        list(warc.split_records(warc.inflate(io.BytesIO(data[:-20]))))
