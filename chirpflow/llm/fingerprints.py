"""Document fingerprints of closed syncmers with their positions.

A k-mer of characters is a closed syncmer when the smallest of its inner
s-mers, by hash, is its first or its last.  That depends on the k-mer alone,
so an edit elsewhere in a text never changes which anchors the rest has.  A
fingerprint has all anchors of a text and where they stand, so it grows with
the text and a shared passage shows however long the texts are; two
fingerprints are alike in so far as they share anchors in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.word_hashes import mix
from chirpflow.session import read_table, ship_package

INNER_CHARS = 6
ANCHOR_CHARS = 3 * INNER_CHARS

_INNER_PER_ANCHOR = ANCHOR_CHARS - INNER_CHARS + 1

Fingerprint = dict[int, int]


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in characters) and 64-bit hashes of a text's closed syncmers."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    count = len(chars) - ANCHOR_CHARS + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = np.zeros(len(chars) - INNER_CHARS + 1, dtype=np.uint64)
    for i in range(INNER_CHARS):
        inner = inner * np.uint64(0x9E3779B97F4A7C15) + chars[i : i + len(inner)]
    inner = mix(inner)
    smallest, width = inner, 1
    while width < _INNER_PER_ANCHOR:
        step = min(width, _INNER_PER_ANCHOR - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    last = inner[_INNER_PER_ANCHOR - 1 :]
    at = np.flatnonzero((smallest == inner[:count]) | (smallest == last))
    hashes = inner[at]
    for shift in (INNER_CHARS, 2 * INNER_CHARS):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + inner[at + shift])
    return at, hashes


def fingerprint(text: str) -> Fingerprint:
    """All anchors by rising hash, each with its first position.

    A text without anchors is one anchor as a whole; an empty text has none.
    """
    at, hashes = syncmers(text)
    if not len(at):
        return {int.from_bytes(hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()[:4]): 0} if text else {}
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    values, first = np.unique(short, return_index=True)
    return dict(zip(values.tolist(), at[first].tolist()))


def as_text(anchors: Fingerprint) -> str:
    """``hash:position`` of every anchor, in hexadecimal, by rising hash."""
    return ",".join([f"{h:08x}:{p:x}" for h, p in anchors.items()])


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Share of common text, 0 to 1, from all anchors that stand in the same order.

    Two empty fingerprints are alike.
    """
    if not a or not b:
        return float(not a and not b)
    shared = a.keys() & b.keys()
    chain: list[int] = []
    for _, place in sorted((a[h], b[h]) for h in shared):
        i = bisect_left(chain, place)
        chain[i : i + 1] = [place]
    return 2 * len(chain) / (len(a) + len(b) - len(shared) + len(chain))


def with_next_document(documents: DataFrame, scan, schema: str) -> DataFrame:
    """Run ``scan`` over runs of documents in falling order of ``doc_id``.

    The documents are dealt out once, by ranges of ids.  The first document
    of each range also visits the range before it (that of the first range
    visits the last one), so every document meets its successor.  Rows carry
    doc_id, text, run and visits.
    """
    spark = documents.sparkSession
    ship_package(spark)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit((i + 1) / parts) for i in range(parts)))
    bounds = keyed.agg(F.percentile_approx("key", shares, F.lit(100 * parts))).first()[0]
    bounds = np.unique(np.array(bounds or [0], dtype=np.int64))

    @F.arrow_udf("int")
    def run_of(keys: pa.Array) -> pa.Array:
        return pa.array(len(bounds) - np.searchsorted(bounds, keys.to_numpy()), pa.int32())

    heads = sorted(tuple(r) for r in keyed.select(run_of("key").alias("run"), "key").groupBy("run").agg(F.max("key")).collect())
    visited = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    firsts = np.array(sorted(visited), dtype=np.int64)
    targets = np.array([visited[k] for k in firsts.tolist()], dtype=np.int32)

    @F.arrow_udf("array<int>")
    def runs_of(keys: pa.Array) -> pa.Array:
        k = keys.to_numpy()
        own = (len(bounds) - np.searchsorted(bounds, k)).tolist()
        place = np.minimum(np.searchsorted(firsts, k), len(firsts) - 1)
        is_head = firsts[place] == k
        return pa.array(
            [[o, t] if h else [o] for o, t, h in zip(own, targets[place].tolist(), is_head.tolist())], pa.list_(pa.int32())
        )

    return (
        keyed.select("doc_id", "text", "key", F.posexplode(runs_of("key")).alias("visits", "run"))
        .repartition(parts, "run")
        .sortWithinPartitions("run", "visits", F.desc("key"), F.xxhash64("text"))
        .drop("key")
        .mapInArrow(scan, schema)
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document, its edited text and its successor."""
    held = None
    for batch in batches:
        rows = []
        for doc_id, text, visits, run in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "visits", "run"))):
            own = fingerprint(text) if not visits or (held and held[2] == run) else None
            if held and held[2] == run:
                rows.append(_row(*held[:2], held[3], text, own))
                held = None
            if not visits:
                held = doc_id, text, run, own
        if rows:
            yield _batch(rows, batch.schema.field("doc_id").type)


def _row(doc_id, text: str, anchors: Fingerprint, successor: str, successor_anchors: Fingerprint) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + successor[:half]
    edited_anchors = fingerprint(edited)
    return (
        doc_id,
        len(text),
        hashlib.sha256(edited.encode()).hexdigest(),
        as_text(anchors),
        as_text(edited_anchors),
        likeness(anchors, edited_anchors),
        likeness(anchors, successor_anchors),
    )


_COLUMNS = {
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, *_COLUMNS.values()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", *_COLUMNS])


def edit_resistance(documents: DataFrame) -> DataFrame:
    """Fingerprint each document before and after half of it is replaced.

    Takes ``doc_id, text``; other columns are ignored.  The second half of a
    text gives way to the start of the next document, in falling order of id
    with the first after the last.  Null texts count as empty, null ids as
    smallest; equal ids follow a hash of their text, and only the first of
    equal ids and texts counts as a successor.  A lone document follows itself.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return with_next_document(
        documents,
        _compare,
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike edited and unrelated texts come out."""
    return edit_resistance(read_table(spark, data_dir, "documents"))
