"""Writing and reading web archives."""

import base64
import hashlib

import pytest

from centrik.llm import warc
from centrik.session import new_run_dir


def test_round_trip(spark):
    """Repeated, null and empty payloads, odd addresses and a record larger
    than an archive; all made up."""
    pages = [(1, "http://a.example/ü x", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "", None), (7, "u", ""), (5, "u", "é\r\n\r\nx" * 1000), (6, "u", "<p>one</p>")]
    table = spark.createDataFrame([(*p, "more") for p in pages], "page_id long, url string, html string, refers_to string")
    path = new_run_dir(spark, "archive-test")
    warc.write_archives(table, path, archive_bytes=400)
    rows = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(pages)
    first = {1: 1, 2: 1, 6: 1, 3: 3, 7: 3, 5: 5}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first[page_id] == page_id else ("revisit", first[page_id]))
        assert row["html"] == (payload if first[page_id] == page_id else None)
    empty = new_run_dir(spark, "archive-test")
    warc.write_archives(table.where("false"), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_damage_is_found():
    """Archives that the test damages on purpose."""
    archive = warc.page_record(1, "u", b"abc" * 50, None) + warc.page_record(2, "u", b"", 1)
    assert [r.fields["WARC-Type"] for r in warc.read_records(archive)] == ["response", "revisit"]
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(archive[:-30]))
    record = next(warc.read_records(archive))
    record.block = record.block.replace(b"abc", b"abd", 1)
    with pytest.raises(warc.DamagedArchive):
        warc._verify(record)
