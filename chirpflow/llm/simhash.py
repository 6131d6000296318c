"""Near-duplicate documents by SimHash fingerprints and covering anchors.

Two 64-bit fingerprints link when they differ in few bits.  To find all links
without comparing all pairs, the bits are cut into three parts, each read as
a word of the binary Golay code's 23-bit space, in which every word lies
within 3 bits of exactly one codeword.  Triples of codewords are the anchors:
they cover all fingerprints with radius 9.

Between two fingerprints at distance d there is a point at most d / 2 from
each (rounded up for one of them).  A fingerprint is therefore copied to the
anchors of all points within half the threshold, that is to every anchor in
reach of the covering radius plus that half, and two linked fingerprints
always meet at an anchor.  Only those that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations, product
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.components import components
from chirpflow.llm.storage import written
from chirpflow.session import read_table, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
_SEED = 42

_CODE_BITS, _CHECK_BITS, _RADIUS = 23, 11, 3
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011
#: Lowest bit and width of the three parts of a fingerprint.
_PARTS = ((0, 22), (22, 21), (43, 21))
#: Groups up to this size are compared all with all; larger ones one row at a time.
_SMALL_GROUP = 16

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())], dtype="<u8"
    )
    cells = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def with_simhash(documents: DataFrame, column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of ``text`` as a signed long; null counts as no words."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return documents.withColumn(column, fingerprint("text"))


@lru_cache(maxsize=None)
def _code_tables(steps: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Check bits of each 12-bit head, and flips from a word to nearby codewords.

    ``flips[s][c]`` lists the bit patterns that lead from a word with check
    value ``c`` to the codewords that s flipped bits, but no fewer, can bring
    within the covering radius; unused places hold -1.
    """
    remainder = np.zeros(_CODE_BITS, dtype=np.int64)
    for bit in range(_CODE_BITS):
        value = 1 << bit
        for high in range(_CODE_BITS - 1, _CHECK_BITS - 1, -1):
            if value >> high & 1:
                value ^= _GENERATOR << (high - _CHECK_BITS)
        remainder[bit] = value

    def patterns(weight: int) -> tuple[np.ndarray, np.ndarray]:
        sets = np.array([*combinations(range(_CODE_BITS), weight)], dtype=np.int64).reshape(comb(_CODE_BITS, weight), weight)
        return np.bitwise_xor.reduce(remainder[sets], axis=1), (1 << sets).sum(axis=1)

    flips = []
    for step in range(steps + 1):
        weights = range(_RADIUS + 1) if step == 0 else [_RADIUS + step]
        check, flip = (np.concatenate(x) for x in zip(*map(patterns, weights)))
        order = np.argsort(check, kind="stable")
        check, flip = check[order], flip[order]
        place = np.arange(len(check)) - np.searchsorted(check, check)
        table = np.full((1 << _CHECK_BITS, int(place.max()) + 1), -1, dtype=np.int64)
        table[check, place] = flip
        flips.append(table)
    return remainder, flips


def anchors(fingerprints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's anchors: positions in the input, and anchor numbers."""
    steps = (max_bits + 1) // 2
    remainder, flips = _code_tables(steps)
    words, checks = [], []
    for low, width in _PARTS:
        word = (fingerprints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
        check = np.zeros(len(word), dtype=np.int64)
        for bit in range(width):
            check ^= np.where(word >> bit & 1, remainder[bit], 0)
        words.append(word)
        checks.append(check)
    rows, numbers = [], []
    for share in product(range(steps + 1), repeat=3):
        if sum(share) > steps:
            continue
        row, number = np.arange(len(fingerprints)), np.zeros(len(fingerprints), dtype=np.int64)
        for part, step in enumerate(share):
            flip = flips[step][checks[part][row]]
            at, column = np.nonzero(flip >= 0)
            head = (words[part][row[at]] ^ flip[at, column]) >> _CHECK_BITS
            row, number = row[at], number[at] << (_CODE_BITS - _CHECK_BITS) | head
        rows.append(row)
        numbers.append(number)
    return np.concatenate(rows), np.concatenate(numbers)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def _links(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_bits`` at each anchor; rows come sorted by anchor."""
    starts = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1))
    sizes = np.diff(starts, append=len(anchor))
    small = np.repeat(sizes <= _SMALL_GROUP, sizes)
    found = []
    for shift in range(1, _SMALL_GROUP):
        a, b = prints[shift:], prints[:-shift]
        hit = (anchor[shift:] == anchor[:-shift]) & small[shift:] & _near(a, b, max_bits)
        found.append((a[hit], b[hit]))
    for start, size in zip(starts[sizes > _SMALL_GROUP], sizes[sizes > _SMALL_GROUP]):
        left = prints[start : start + size]
        reached: list[np.ndarray] = []
        while len(left):
            if not reached:
                reached, left = [left[:1]], left[1:]
            node = reached[-1][0]
            reached[-1] = reached[-1][1:]
            if not len(reached[-1]):
                reached.pop()
            hit = _near(left, node, max_bits)
            if hit.any():
                found.append((left[hit], np.full(int(hit.sum()), node)))
                reached.append(left[hit])
                left = left[~hit]
    return tuple(np.concatenate(x) for x in zip(*found))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one long column of distinct values.  A dense group gets
    enough links to hold it together, not one per pair.
    """
    ship_package(prints.sparkSession)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(values), 2000):
                row, number = anchors(values[start : start + 2000], max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), pa.array(values[start + row].view(np.int64))], names=["anchor", "fingerprint"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is None:
                cut = len(anchor)
            else:
                anchor = np.concatenate([anchor, batch.column(0).to_numpy()])
                held = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
                cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if cut:
                a, b = _links(anchor[:cut], held[:cut], max_bits)
                pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(p.view(np.int64)) for p in pairs.T.copy()], names=["a", "b"])
                anchor, held = anchor[cut:], held[cut:]

    copies = prints.mapInArrow(copy, "anchor long, fingerprint long")
    return (
        copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Takes ``doc_id, text``; other columns are ignored.  Returns doc_id,
    fingerprint (signed long) and component_id, the smallest doc_id that can
    be reached over links.  Null and empty texts share the fingerprint zero
    and so one group; repeated rows each get a row; a null doc_id is never a
    group's name unless all of the group have none.
    """
    hashed = with_simhash(documents.select("doc_id", "text"), "fingerprint", shingle_words).select("doc_id", "fingerprint")
    hashed = written(hashed, "fingerprints")
    first = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(linked_fingerprints(first.select("fingerprint"), max_bits))
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(names, "root").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the row with the smallest id of each near-duplicate group, unchanged.

    Rows are told apart by a number of their own, so texts that share an id or
    have none are judged each by itself.  A row without an id is kept only if
    all of its group have none.
    """
    rows = written(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    ids = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    ids = written(ids, "grouped-rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = ids.groupBy("component_id").agg(first.alias("first")).select("first._row")
    copies = ids.select("_row").join(kept, "_row", "left_anti")
    return rows.join(written(copies, "near-copies"), "_row", "left_anti").drop("_row")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash in hex and the group of near copies that it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
