import base64
import gzip
import hashlib
import io
import json

from tablewright.llm.warc import mark_revisits, normalise_archives, page_records, read_archives, split_members, write_archives


def check(rows, pages):
    want = {}
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: p[0]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        seen = first.setdefault(payload, page_id)
        want[page_id] = (len(payload), digest, "response" if seen == page_id else "revisit", None if seen == page_id else seen)
    assert {r.page_id: tuple(r)[1:] for r in rows} == want
    assert len(rows) == len(pages)


def test_round_trip(spark, out_dir):
    pages = [(i, u, h) for i, (u, h) in enumerate([
        ("http://a.example/é ü\r\nX: y", "WARC/1.1\r\n\r\nno record"), (None, None), ("", ""), ("u", "é\n" * 200_000), ("v", "same"), ("w", "same"), ("x", "same"), ("y", "é\n" * 200_000)])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = normalise_archives(write_archives(mark_revisits(table), out_dir), out_dir)
    check(read_archives(found).collect(), pages)
    assert sum(r.records for r in found.collect()) == len(pages)
    only_long = mark_revisits(table, least_bytes=5).where("refers_to is not null").collect()
    assert [(r.page_id, r.refers_to) for r in only_long] == [(7, 3)]
    assert read_archives(normalise_archives(write_archives(mark_revisits(table.where("page_id < 0")), out_dir), out_dir)).count() == 0


def test_pages_without_an_id(spark, out_dir):
    table = spark.createDataFrame([(None, "u", "same"), (None, "v", "same"), (7, "w", "same"), (9, "x", "same"), (None, "y", "alone")], "page_id long, url string, html string")
    rows = read_archives(normalise_archives(write_archives(mark_revisits(table), out_dir), out_dir)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in rows) == [
        (0, 4, "response", None), (0, 4, "response", None), (0, 5, "response", None), (7, 4, "response", None), (9, 4, "revisit", 7)]


def test_archives_are_normalised_by_many_tasks(spark, out_dir):
    table = spark.range(40).selectExpr("id as page_id", "'u' as url", "string(id) as html", "null as refers_to").repartition(4)
    made = write_archives(table, out_dir)
    attempts = {r.archive.rpartition("records-")[2].partition("-")[0] for r in normalise_archives(made, out_dir).collect()}
    assert len(attempts) == made.count() > 1


def test_each_record_is_a_member():
    record = lambda i: f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{i}>\r\nContent-Length: {i}\r\n\r\n{'z' * i}\r\n\r\n".encode()
    source = io.BytesIO(gzip.compress(b"".join(map(record, range(5)))) + gzip.compress(record(5)))
    target, index = io.BytesIO(), io.BytesIO()
    assert split_members(source, target, index) == 6
    for i, line in enumerate(map(json.loads, index.getvalue().splitlines())):
        member = target.getvalue()[line["offset"] : line["offset"] + line["length"]]
        assert gzip.decompress(member) == record(i) and line["id"] == f"<urn:x:{i}>"


def test_whole_table(spark, sf001):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").collect()]
    check(page_records(spark, sf001).collect(), pages)
