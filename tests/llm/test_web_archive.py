"""Archives round trip; pages are made up for the test."""

import io
import random
import re

from chirpflow.llm.web_archive import chunked, page_records, payload_digest, read_archives, read_records, unchunked, write_archives


def test_chunked_framing():
    for body in (b"", b"x", bytes(range(256)) * 100):
        assert unchunked(chunked(body, 1000)) == body
    assert unchunked(b"3;name=x\r\nabc\r\n0\r\n\r\n") == b"abc"
    for damaged in (b"", b"5\r\nabc\r\n0\r\n\r\n", b"zz\r\n", b"3\r\nabc\r\n"):
        assert unchunked(damaged) is None


def test_round_trip_with_segments_and_revisits(spark, tmp_path):
    rng = random.Random(6)
    long = "".join(rng.choices("abcdé𝔘<> \r\n", k=60_000))
    pages = [(1, "http://a.test/ \n", "same"), (2, None, "same"), (3, "u", long), (4, "u", None), (5, "u", ""), (6, "u", long + "x"), (9, "u", long), (7, "u", "same"), (6, "u", long + "x"), (None, "u", "alone")]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    path = str(tmp_path / "warc")
    files = write_archives(frame, path, file_bytes=50_000)
    found = read_archives(files, path).collect()
    origins = {r.origin: r for r in found}
    assert len(origins) == len(pages)
    assert all(origins[r.refers_to].payload_digest == r.payload_digest for r in found if r.refers_to)
    page = lambda name: name and re.sub(":[0-9]+>$", ">", name)
    got = sorted(((page(r.origin), r.type, page(r.refers_to), r.payload_bytes, r.payload_digest) for r in found), key=str)
    expected = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        same = [p for p, _, h in pages if (h or "") == (html or "") and p is not None]
        last = max(same, default=page_id)
        refers = None if last == page_id else f"<urn:page:{last}>"
        expected.append((f"<urn:page:{'' if page_id is None else page_id}>", "revisit" if refers else "response", refers, len(body), payload_digest(body)))
    assert got == sorted(expected, key=str)
    empty = str(tmp_path / "none")
    assert read_archives(write_archives(frame.limit(0), empty), empty).count() == 0


def test_long_pages_with_equal_or_no_ids_stay_whole(spark, tmp_path):
    rng = random.Random(7)
    pages = [(i, "u", "".join(rng.choices("abcd<> ", k=n))) for i in (1, None) for n in (40_000, 150_000, 90_000, 200_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    path = str(tmp_path / "warc")
    found = read_archives(write_archives(frame, path), path).collect()
    assert sorted(r.payload_digest or "" for r in found) == sorted(payload_digest(html.encode()) for _, _, html in pages)


def test_missing_segment_gives_no_payload(spark, tmp_path):
    records = list(page_records("1", "u", b"x" * 5000, None, "2024-01-01T00:00:00Z", segment_bytes=1000))
    assert [r[0].get("WARC-Segment-Number") for r in records] == list("123456")
    (tmp_path / "a.warc").mkdir()
    import gzip

    for name, kept in (("whole", records[::-1]), ("broken", records[:2] + records[3:])):
        data = b"".join(
            gzip.compress("\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in h.items()), f"Content-Length: {len(b)}", "", ""]).encode() + b + b"\r\n\r\n")
            for h, b in kept
        )
        assert len(list(read_records(io.BytesIO(data)))) == len(kept)
        (tmp_path / name).write_bytes(data)
        page = read_archives(spark.createDataFrame([(name,)], "file string"), str(tmp_path)).collect()
        assert [p.payload_bytes for p in page] == [5000 if name == "whole" else None]
