import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tidyshard.llm.warc import mark_revisits, open_folder, read_archives, write_archives
from tidyshard.session import new_work_path

SCHEMA = "page_id long, url string, html string, payload int"


@pytest.mark.parametrize("split_bytes", [777, 50_000, 1 << 30])
def test_round_trip_in_splits(spark, split_bytes):
    rows = [(i, f"http://x/{i}", f"<p>{i % 40}</p>\r\n\r\nWARC/1.1 \x1f " * (i % 9 + 1), 0) for i in range(300)]
    rows += [(300, None, None, 1), (301, "http://x/\r\nWARC-Type: x", "", 1), (302, "u", "é" * 200_000, 1)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    archives = write_archives(mark_revisits(pages), new_work_path(spark, "warc"))
    got = {int(r.record_id.rpartition(":")[2]): r for r in read_archives(archives, split_bytes).collect()}
    assert len(got) == len(rows)
    first = {}
    for page_id, _, html, _ in rows:
        first.setdefault(html or "", page_id)
    for page_id, url, html, _ in rows:
        r, body = got[page_id], (html or "").encode()
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        if first[html or ""] == page_id:
            assert (r.record_type, bytes(r.payload), r.refers_to, r.intact) == ("response", body, None, True)
        else:
            assert (r.record_type, r.payload, r.refers_to) == ("revisit", None, f"urn:page:{first[html or '']}")


def test_damage_costs_only_the_damaged_record(spark):
    folder = new_work_path(spark, "warc")
    rows = [(f"urn:page:{i}", "u", str(i).encode() * 500, None) for i in range(30)]
    records = spark.createDataFrame(rows, "record_id string, target_uri string, payload binary, refers_to string").coalesce(1)
    archives = write_archives(records, folder)
    path = open_folder(archives.first().archive)[1]
    places = sorted(r.position for r in read_archives(archives).collect())
    data = bytearray(open(path, "rb").read())
    assert gzip.decompress(bytes(data)).count(b"WARC/1.1") == 30  # any gzip reader can read the archive
    data[places[7]:places[7] + 40] = b"\0" * 40  # made-up damage
    with open(path, "wb") as out:
        out.write(data[:-20])
    cut = archives.withColumn("n_bytes", F.col("n_bytes") - 20)
    assert sorted(int(r.record_id[9:]) for r in read_archives(cut, 400).collect()) == [i for i in range(29) if i != 7]


def test_no_pages(spark):
    archives = write_archives(mark_revisits(spark.createDataFrame([], SCHEMA)), new_work_path(spark, "warc"))
    assert read_archives(archives).count() == 0


def test_least_size_repeated_rows_and_null_ids(spark):
    rows = [(1, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abcd", 0), (4, "u", "abcd", 0), (4, "u", "abcd", 0), (None, "u", "abcd", 0)]
    got = mark_revisits(spark.createDataFrame(rows, SCHEMA), least_bytes=3).collect()
    assert sorted((r.record_id, r.refers_to or "") for r in got) == [
        ("urn:page:", "urn:page:3"), ("urn:page:1", ""), ("urn:page:2", ""), ("urn:page:3", ""), ("urn:page:4", "urn:page:3"), ("urn:page:4", "urn:page:3")]
