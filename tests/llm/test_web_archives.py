"""Conversion of small ARC files, written here by hand, to WARC and back."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from mlyard.llm import web_archives
from mlyard.llm.web_archives import ARC_FIELDS

BODY = "<p>é</p>\r\n\r\nWARC/1.1\r\n\n".encode()
COPY = b"copy " * 300


def http(payload, length=True):
    declared = f"Content-Length: {len(payload)}\r\n" if length else ""
    return f"HTTP/1.1 200 OK\r\n{declared}\r\n".encode() + payload


def arc(name, version, records, between=b"\n"):
    """An ARC file; records are (URL, timestamp, type, content)."""
    block = f"{version} 0 someone\n{ARC_FIELDS[version]}\n".encode()
    parts = [f"filedesc://{name} 0.0.0.0 2006 text/plain {len(block)}\n".encode() + block]
    more = " 200 sum - 12 file.arc" if version == "2" else ""
    parts += [f"{url} 192.0.2.7 {stamp} {kind}{more} {len(content)}\n".encode() + content for url, stamp, kind, content in records]
    return between.join(parts) + between


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    (folder / "arc").mkdir()
    one = arc("a.arc", "1", [("http://a.example/with space", "20060131123001", "text/html", http(BODY)), ("http://a.example/empty", "20060131", "text/html", http(b"")),
                             ("http://a.example/copy", "20060201000000", "text/html", http(COPY)), ("dns:a.example", "20060131123002", "text/dns", b"a.example. IN A 192.0.2.7\n")])
    two = arc("b.arc", "2", [("http://b.example/copy", "20070201000000", "text/html", http(COPY)), ("http://b.example/copy", "20070201000000", "text/html", http(COPY)),
                             ("ftp://b.example/f", "20070201000001", "text/plain", COPY), ("http://b.example/short", "20070201000002", "text/html", http(BODY, length=False))])
    # The first file as separate gzip members, as crawlers write them; the second without its last line feed.
    (folder / "arc/a.arc.gz").write_bytes(b"".join(gzip.compress(one[i:i + 200]) for i in range(0, len(one), 200)))
    (folder / "arc/b.arc.gz").write_bytes(gzip.compress(two[:-1]))
    web_archives.convert_archives(spark, str(folder / "arc"), str(folder / "warc"))
    return folder


def test_records_survive_conversion(spark, converted):
    rows = {(r["uri"], r["date"]): r for r in web_archives.read_warc(spark, str(converted / "warc")).where("type != 'revisit'").collect()}
    assert rows["http://a.example/with space", "2006-01-31T12:30:01Z"]["payload"] == BODY
    assert rows["http://b.example/short", "2007-02-01T00:00:02Z"]["payload"] == BODY
    assert rows["http://a.example/empty", "2006-01-31T00:00:00Z"]["payload"] == b""
    assert rows["dns:a.example", "2006-01-31T12:30:02Z"]["content_type"] == "text/dns"
    assert rows["ftp://b.example/f", "2007-02-01T00:00:01Z"]["type"] == "resource"
    digest = "sha1:" + base64.b32encode(hashlib.sha1(BODY).digest()).decode()
    assert rows["http://b.example/short", "2007-02-01T00:00:02Z"]["payload_digest"] == digest
    assert sum(r["type"] == "warcinfo" for r in rows.values()) <= 2


def test_copies_refer_to_the_latest_capture(spark, converted):
    rows = web_archives.read_warc(spark, str(converted / "warc")).where("uri like '%/copy'").collect()
    kept = [r for r in rows if r["type"] == "response"]
    assert len(rows) == 3 and len(kept) == 1 and kept[0]["payload"] == COPY and kept[0]["date"].startswith("2007")
    assert all(r["refers_to"]["record_id"] == kept[0]["record_id"] and r["payload"] == b"" for r in rows if r["type"] == "revisit")
    table = web_archives.payload_table(web_archives.read_warc(spark, str(converted / "warc"))).where("uri like '%/copy'").collect()
    assert {(r["payload_bytes"], r["payload_digest"]) for r in table} == {(len(COPY), hashlib.sha1(COPY).hexdigest())}


def test_identifiers_are_unique_and_stay_the_same(spark, converted):
    ids = [[r["record_id"] for r in web_archives.read_arc(spark, str(converted / "arc")).orderBy("record_id").collect()] for _ in range(2)]
    assert ids[0] == ids[1] and len(set(ids[0])) == 10


def test_gzip_members_and_standard_layout(converted):
    data = b"".join(gzip.decompress(p.read_bytes()) for p in (converted / "warc").glob("*.gz"))
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: ") and data.endswith(b"\r\n\r\n")


def test_wrong_length_is_noticed(spark, tmp_path):
    # Deliberately corrupted for the test: a header line with a length that is too small.
    data = arc("c.arc", "1", [("http://c.example/", "20060131123001", "text/html", http(b"one\ntwo\nthree"))]).replace(b" 52\n", b" 44\n")
    assert b" 44\n" in data
    (tmp_path / "c.arc.gz").write_bytes(gzip.compress(data))
    with pytest.raises(Exception, match="not an ARC header line"):
        web_archives.read_arc(spark, str(tmp_path)).collect()


def test_many_copies_keep_one(spark):
    # Made-up records: one payload that a third of all rows share.
    rows = spark.range(3000).select(F.col("id").cast("string").alias("record_id"), F.lit("response").alias("type"), F.col("id").cast("string").alias("uri"), F.lit("d").alias("date"),
                                    F.when(F.col("id") % 3 == 0, F.lit("x" * 1000)).otherwise(F.rpad(F.col("id").cast("string"), 1000, "-")).cast("binary").alias("payload"))
    found = web_archives.find_revisits(rows.withColumn("payload_digest", F.sha1("payload")), F.col("uri").cast("long")).collect()
    assert len(found) == 3000
    assert {r["refers_to"]["record_id"] for r in found if r["refers_to"]} == {"2997"} and sum(r["refers_to"] is not None for r in found) == 999
