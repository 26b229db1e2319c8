"""Web archives: legacy ARC files read, converted to WARC and read back.

An ARC file starts with a version block, whose second line names the version
and whose third the fields of all later header lines.  A header line ends with
the length of the content behind it.  `read_arc` parses files by these lines
and gives each record what a WARC record needs: an identifier, made from the
archive's name and the record's place in it, so a repeated task makes it
again; a timestamp; a type; and the digest of the payload.  `find_revisits`
chooses one record of each group of equal payloads to keep it; the others
refer to that one.

Archives are gzip files.  Spark's text source and writer move them, so any
store will do, a lost task leaves nothing behind, and files may be of any
size: a task holds one record at a time.  Files that aren't compressed would
be split between tasks, so they are left out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import BATCH_BYTES, BATCH_ROWS, map_batches, settle

#: Fields of a header line by version, as the version block states them.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
RECORD = "record_id string, type string, uri string, ip string, date string, content_type string, head binary, payload binary, payload_digest string"
REFERENCE = "struct<record_id string, uri string, date string>"
HTTP = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
TASKS_PER_GROUP = 16


class Lines:
    """The bytes of a file that comes line by line."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.rest = lines, None

    def line(self) -> bytes | None:
        """The next line, without its line feed; None at the end."""
        if self.rest is None:
            return next(self.lines, None)
        line, feed, rest = self.rest.partition(b"\n")
        self.rest = rest if feed else None
        return line

    def header(self) -> bytes | None:
        """The next line that isn't blank."""
        while (line := self.line()) is not None:
            if line.strip():
                return line.rstrip(b"\r")
        return None

    def take(self, size: int) -> bytes:
        """The next `size` bytes, and a line feed behind them."""
        parts, have = [], -1
        while have < size and (line := self.line()) is not None:
            parts.append(line)
            have += len(line) + 1
        data = b"\n".join(parts)
        if have > size:
            self.rest = data[size:] if self.rest is None else data[size:] + b"\n" + self.rest
        elif have < size - 1:
            raise ValueError(f"an archive ends {size - have} bytes before its last record does")
        return data[:size].ljust(size, b"\n")  # a file's last line feed isn't reported


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header lines with the blank one behind them, and the payload."""
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[:end.end()], content[end.end():]) if end else (content, b"")


def warc_date(stamp: str) -> str:
    """2006-01-31T12:30:00Z for 20060131123000; missing parts count as their first value."""
    stamp = re.sub(r"\D", "", stamp)[:14]
    return datetime.strptime(stamp + "00010101000000"[len(stamp):], "%Y%m%d%H%M%S").isoformat() + "Z"


def parse_arc(lines: Lines) -> Iterator[tuple]:
    """RECORD tuples of the ARC files in `lines`."""
    archive, number, fields = "", 0, ARC_FIELDS["1"].split()
    while (line := lines.header()) is not None:
        text = line.decode("utf-8", "replace")
        opening = text.startswith("filedesc://")
        values = text.rsplit(" ", 4 if opening else len(fields) - 1)  # only a URL may hold spaces
        named = dict(zip(ARC_FIELDS["1"].split() if opening else fields, values))
        if not named.get("Archive-length", "").isdigit():
            raise ValueError(f"not an ARC header line: {text[:200]}")
        content = lines.take(int(named["Archive-length"]))
        if opening:
            version, definition = (content.decode("utf-8", "replace").splitlines() + ["", ""])[:2]
            archive, number = named["URL"].removeprefix("filedesc://"), 0
            fields = (definition or ARC_FIELDS.get(version.split(" ")[0], ARC_FIELDS["1"])).split()
            kind, content_type, head, payload = "warcinfo", "application/warc-fields", b"", f"description: converted from {archive}, ARC version {version}\r\n".encode()
        elif content.startswith(b"HTTP/"):
            kind, content_type, (head, payload) = "response", HTTP, split_http(content)
        else:
            kind, content_type, head, payload = "response" if named["URL"].startswith("dns:") else "resource", named["Content-type"], b"", content
        identifier = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}>"
        number += 1
        yield identifier, kind, named["URL"], named["IP-address"], warc_date(named["Archive-date"]), content_type, head, payload, digest(payload)


def parse_warc(lines: Lines) -> Iterator[tuple]:
    """Tuples of the records in `lines`: those of RECORD, then what a revisit refers to."""
    while (line := lines.header()) is not None:
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
        named = {}
        while line := (lines.line() or b"").rstrip(b"\r"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.lower()] = value.strip()
        block = lines.take(int(named["content-length"]))
        if named.get("warc-block-digest", digest(block)) != digest(block):
            raise ValueError(f"damaged record {named['warc-record-id']}")
        head, payload = split_http(block) if named.get("content-type") == HTTP else (b"", block)
        reference = {"record_id": named.get("warc-refers-to"), "uri": named.get("warc-refers-to-target-uri"), "date": named.get("warc-refers-to-date")}
        yield (named["warc-record-id"], named["warc-type"], named.get("warc-target-uri"), named.get("warc-ip-address"), named["warc-date"], named.get("content-type"),
               head, payload, named.get("warc-payload-digest"), reference if reference["record_id"] else None)


def read_archives(spark: SparkSession, folder: str, parse: Callable[[Lines], Iterator[tuple]], schema: str) -> DataFrame:
    """The records that `parse` finds in the gzip files of `folder`."""
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(folder).select(F.col("value").cast("binary"))
    names = StructType.fromDDL(schema).names
    kinds = {"refers_to": pa.struct([(n, pa.string()) for n in ("record_id", "uri", "date")]), "head": pa.binary(), "payload": pa.binary()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows))], names)

        rows, size = [], 0
        for row in parse(Lines(line for b in batches for line in b.column(0).to_pylist())):
            rows.append(row)
            size += len(row[7])
            if len(rows) == BATCH_ROWS or size > BATCH_BYTES:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)

    return lines.mapInArrow(run, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the ARC files in `folder`, with what WARC needs (see RECORD).

    Raises on a header line or length that doesn't hold.  Without any file, Spark raises.
    """
    return read_archives(spark, folder, parse_arc, RECORD)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in `folder`, checked against their digests; a revisit has no payload, but refers_to."""
    return read_archives(spark, folder, parse_warc, f"{RECORD}, refers_to {REFERENCE}")


def find_revisits(records: DataFrame, order: Column, least: int = 1000) -> DataFrame:
    """`records` with refers_to: of responses with equal payloads of `least` bytes or more, all refer to the last one by `order`.

    Equal `order` values: the greater record_id.  Only identifiers meet in the
    search; a large group of copies is dealt to TASKS_PER_GROUP tasks.  What it
    finds is written first: if that is small, Spark sends it to the payloads
    and need not shuffle them.
    """
    long_ = records.where((F.col("type") == "response") & (F.octet_length("payload") >= least)).select("payload_digest", "record_id", "uri", "date", order.alias("order"))
    kept = (long_.groupBy("payload_digest").agg(F.count("*").alias("n"), F.max_by(F.struct("record_id", "uri", "date"), F.struct("order", "record_id")).alias("refers_to"))
            .where("n > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TASKS_PER_GROUP - 1)))))
    part = F.pmod(F.xxhash64("record_id"), F.lit(TASKS_PER_GROUP)).cast("int")
    copies = (long_.select("payload_digest", "record_id", part.alias("part")).join(kept, ["payload_digest", "part"])
              .where("record_id != refers_to.record_id").select("record_id", "refers_to"))
    return records.join(settle(copies, "revisits"), "record_id", "left")


def write_warc(records: DataFrame, folder: str) -> None:
    """Write `records` (RECORD and refers_to) to gzip WARC files in `folder`.

    A record that refers to another one becomes a revisit and leaves its payload out.
    """
    def make():
        def record(row):
            fields = {"WARC-Type": row["type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"], "WARC-Target-URI": row["uri"],
                      "WARC-IP-Address": row["ip"] if row["ip"] != "0.0.0.0" else None, "WARC-Payload-Digest": row["payload_digest"]}
            block = row["head"] + row["payload"]
            if row["type"] == "warcinfo":
                fields |= {"WARC-Target-URI": None, "WARC-Filename": row["uri"].removeprefix("filedesc://")}
            if refers_to := row["refers_to"]:
                fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": refers_to["record_id"],
                           "WARC-Refers-To-Target-URI": refers_to["uri"], "WARC-Refers-To-Date": refers_to["date"]}
                block = row["head"]
            fields |= {"WARC-Block-Digest": digest(block), "Content-Type": row["content_type"], "Content-Length": len(block)}
            return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode() + block

        return lambda batch: pa.RecordBatch.from_arrays([pa.array(map(record, batch.to_pylist()), pa.binary())], ["record"])

    # The cast keeps the bytes as they are.
    written = map_batches(records, "record binary", make).select(F.col("record").cast("string"))
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def convert_archives(spark: SparkSession, source: str, target: str, order: Column | None = None, least: int = 1000) -> None:
    """Convert the ARC files in folder `source` to WARC files in the new folder `target`.

    Of equal payloads of at least `least` bytes, the last one by `order` (the
    latest capture) is kept.
    """
    write_warc(find_revisits(read_arc(spark, source), F.col("date") if order is None else order, least), target)


def payload_table(records: DataFrame) -> DataFrame:
    """(uri, payload_bytes, payload_digest, record_type, refers_to) of the responses and revisits in `records`.

    The digest is bare lower-case hex.  The size of a revisit's payload is the
    one that its HTTP header declares.
    """
    def make():
        def step(batch):
            rows = [r for r in batch.to_pylist() if r["type"] in ("response", "revisit")]
            declared = [re.search(rb"(?im)^content-length:\s*(\d+)", r["head"]) for r in rows]
            sizes = [len(r["payload"]) if r["type"] == "response" else d and int(d[1]) for r, d in zip(rows, declared)]
            digests = [base64.b32decode(r["payload_digest"].removeprefix("sha1:")).hex() for r in rows]
            columns = [r["uri"] for r in rows], sizes, digests, [r["type"] for r in rows], [r["refers_to"] and r["refers_to"]["uri"] for r in rows]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if c is sizes else pa.string()) for c in columns], ["uri", "payload_bytes", "payload_digest", "record_type", "refers_to"])
        return step

    return map_batches(records, "uri string, payload_bytes long, payload_digest string, record_type string, refers_to string", make)
