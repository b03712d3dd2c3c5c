"""Web archives written and read back."""

from base64 import b32encode
from gzip import compress
from hashlib import sha1

import pytest

from creditlens.llm.warc import parse_archive, read_archives, with_original_payloads, write_archives

# Made up for the test: equal payloads, null and empty ones, record ends and line breaks inside.
PAGES = [(3, "http://a", "same"), (1, "http://b\r\nX: y", "same"), (2, None, None), (5, "http://c", ""),
         (4, "http://d", "a\r\n\r\nWARC/1.1\r\n\r\n é"), (6, "http://e", "x" * 300_000), (None, "http://f", "same"), (1, "http://b", "same")]


@pytest.mark.parametrize("least", [0, 100])
def test_archives_round_trip(spark, work_dir, least):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumnRenamed("url", "link"),
                   work_dir + "/warc", least, url_col="link")
    records = read_archives(spark, work_dir + "/warc")
    found = sorted(tuple(r) for r in with_original_payloads(records)
                   .select("record_id", "payload_bytes", "payload_digest", "record_type", "refers_to").fillna("").collect())
    first = {}
    for i, _, html in PAGES:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in PAGES:
        data = (html or "").encode()
        again = i is not None and len(data) >= least and first[html or ""] != i
        want.append((f"urn:page:{'none' if i is None else i}", len(data), b32encode(sha1(data).digest()).decode(),
                     "revisit" if again else "response", f"urn:page:{first[html or '']}" if again else ""))
    assert found == sorted(want)
    assert all((r.payload is None) == (r.record_type == "revisit") for r in records.collect())


def test_archives_gzipped_by_record():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 9\r\n\r\nH: 1\r\n\r\nb\r\n\r\n"
    assert [r["payload"] for r in parse_archive(compress(record) + compress(record))] == [b"b", b"b"]


def test_no_pages(spark, work_dir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), work_dir + "/warc")
    assert read_archives(spark, work_dir + "/warc").count() == 0
