"""Write pages as WARC archives and put segmented records together again.

A page whose record is longer than a limit is cut into a first record and
continuation records, which name the first as their origin and carry rising
segment numbers; the last also states the total length.  Bodies are sent in
chunked transfer framing.  Reading groups continuation records by origin,
orders them by segment number, checks the total length and removes the
framing.

Pages with equal payloads are stored once, as a response; the others only
point to it, as revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.storage import open_folder, written
from chirpflow.session import new_output_dir, read_table, ship_package

FILE_BYTES = 64 << 20
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A body in chunked transfer framing."""
    parts = [b"%x\r\n%s\r\n" % (len(p), p) for p in (body[i : i + size] for i in range(0, len(body), size))]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(data: bytes) -> bytes | None:
    """The body of chunked transfer framing; None if the framing is damaged."""
    parts, at = [], 0
    while True:
        end = data.find(b"\r\n", at)
        try:
            size = int(data[at:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size <= 0:
            return b"".join(parts) if size == 0 else None
        at = end + 2 + size
        if data[at : at + 2] != b"\r\n":
            return None
        parts.append(data[end + 2 : at])
        at += 2


def payload_digest(body: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(body).digest()).decode()


def page_records(
    name: str, url: str | None, body: bytes, refers_to: str | None, captured: str, segment_bytes: int = SEGMENT_BYTES
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record that stores a page."""
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": captured,
        "WARC-Payload-Digest": f"sha1:{payload_digest(body)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        head |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        yield head, http + b"Content-Length: %d\r\n\r\n" % len(body)
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(body)
    if len(block) <= segment_bytes:
        yield head, block
        return
    starts = range(0, len(block), segment_bytes)
    for number, start in enumerate(starts, 1):
        if number > 1:
            head = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:page:{name}:segment:{number}>",
                "WARC-Date": captured,
                "WARC-Segment-Origin-ID": f"<urn:page:{name}>",
            }
        head["WARC-Segment-Number"] = str(number)
        if number == len(starts):
            head["WARC-Segment-Total-Length"] = str(len(block))
        yield head, block[start : start + segment_bytes]


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per page (``page_id, url, html``) and list the files.

    Null html counts as empty.  Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest page_id is the response;
    without any id all of them are.  A record id is the page_id and the number
    of the page's row, so pages with equal ids or none stay apart.  Other
    columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    captured = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digested = written(
        rows.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("row", F.monotonically_increasing_id()),
        "numbered-pages",
    )
    repeated = written(
        digested.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "row")).alias("kept"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .drop("pages"),
        "repeated-payloads",
    )
    name = lambda page_id, row: F.concat_ws(":", F.coalesce(page_id.cast("string"), F.lit("")), row)
    marked = digested.join(repeated, "digest", "left").select(
        name(F.col("page_id"), F.col("row")).alias("name"),
        "url",
        "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("kept.page_id")), name(F.col("kept.page_id"), F.col("kept.row"))).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = open_folder(path)
        fs.create_dir(folder)
        out, size = None, 0
        for batch in batches:
            for name, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    file, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{folder}/{file}", compression=None)
                for head, block in page_records(name, url, html.encode(), refers_to, captured):
                    lines = [f"{k}: {v}" for k, v in (head | {"Content-Length": str(len(block))}).items()]
                    data = gzip.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n", 1)
                    out.write(data)
                    size += len(data)
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [file]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [file]})

    return written(marked.mapInArrow(write, "file string"), "archive-list")


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an open archive, gzipped or not."""
    with gzip.GzipFile(fileobj=source) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                head[name.strip().lower()] = value.strip()
            yield head, stream.read(int(head.get("content-length", 0)))


_RECORD = {
    "origin": pa.string(),
    "type": pa.string(),
    "segment": pa.int64(),
    "total": pa.int64(),
    "digest": pa.string(),
    "refers_to": pa.string(),
    "block": pa.binary(),
}
_PAGE_ROW = {
    "origin": pa.string(),
    "type": pa.string(),
    "refers_to": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}
_PAGE_SCHEMA = "origin string, type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _columns(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))


def _page(record: dict, block: bytes | None) -> tuple:
    """One page from its whole record; no payload if the record is damaged."""
    head, _, body = (block or b"").partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
    if record["type"] == "revisit":
        size = int(fields.get(b"content-length", b"0"))
        return record["origin"], "revisit", record["refers_to"], size, (record["digest"] or "").removeprefix("sha1:"), None
    if block is not None and fields.get(b"transfer-encoding") == b"chunked":
        body = unchunked(body)
    if block is None or body is None:
        return record["origin"], record["type"], None, None, None, None
    return record["origin"], record["type"], None, len(body), payload_digest(body), body


def _reassemble(table: pa.Table) -> pa.Table:
    """The page whose segments these are."""
    parts = sorted(table.to_pylist(), key=lambda r: r["segment"])
    if parts[0]["segment"] != 1:
        return pa.table([[]] * len(_PAGE_ROW), pa.schema(_PAGE_ROW))
    block = b"".join(p["block"] for p in parts)
    whole = [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total"] == len(block)
    return pa.Table.from_batches([_columns([_page(parts[0], block if whole else None)], _PAGE_ROW)])


def read_archives(files: DataFrame, path: str) -> DataFrame:
    """Every page of the archives: origin (record id), type, refers_to, payload and its size and digest.

    A page with a missing segment, a wrong total length or damaged framing
    comes without payload, size and digest.
    """
    spark = files.sparkSession
    ship_package(spark)

    def scan(segmented: bool):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = open_folder(path)
            for batch in batches:
                for name in batch.column(0).to_pylist():
                    rows, size = [], 0
                    with fs.open_input_stream(f"{folder}/{name}", compression=None) as source:
                        for head, block in read_records(source):
                            if head.get("warc-type") not in ("response", "revisit", "continuation"):
                                continue
                            if ("warc-segment-number" in head) != segmented:
                                continue
                            record = {
                                "origin": head.get("warc-segment-origin-id", head.get("warc-record-id")),
                                "type": head["warc-type"],
                                "segment": int(head.get("warc-segment-number", 1)),
                                "total": int(head["warc-segment-total-length"]) if "warc-segment-total-length" in head else None,
                                "digest": head.get("warc-payload-digest"),
                                "refers_to": head.get("warc-refers-to"),
                                "block": block,
                            }
                            rows.append(tuple(record.values()) if segmented else _page(record, block))
                            size += len(block)
                            if size > 4 << 20:
                                yield _columns(rows, _RECORD if segmented else _PAGE_ROW)
                                rows, size = [], 0
                    if rows:
                        yield _columns(rows, _RECORD if segmented else _PAGE_ROW)

        return read

    spread = files.repartition(spark.sparkContext.defaultParallelism * 4, "file")
    whole = spread.mapInArrow(scan(False), _PAGE_SCHEMA)
    segments = spread.mapInArrow(
        scan(True),
        "origin string, type string, segment long, total long, digest string, refers_to string, block binary",
    )
    return whole.unionByName(segments.groupBy("origin").applyInArrow(_reassemble, _PAGE_SCHEMA))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as archives, read them back and list what they hold."""
    pages = read_table(spark, data_dir, "pages")
    path = new_output_dir(spark, "archives")
    found = read_archives(write_archives(pages, path), path)
    page = lambda c: F.nullif(F.regexp_extract(c, r"<urn:page:(.*):[0-9]+>", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    return found.select(
        page("origin").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
