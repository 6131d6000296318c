"""Draw documents whose words are distributed like those of a target corpus.

Every run of one or two words falls into one of 10,000 hashed buckets.  A
bucket gains by how much more often the target uses it than the documents do;
a document's weight is the mean gain of its features, and documents are drawn
without replacement by weight plus seeded Gumbel noise.

The sums are bit-sliced.  The bucket counts of a document are stored as bit
planes, one bit a bucket: plane j holds bit j of every count.  The gains are
planes too, in two's complement.  The total gain of a document is then the
number of common bits of every pair of planes, times the power of two that the
pair stands for: exact whole numbers from AND and popcount alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.storage import written
from chirpflow.llm.task_sums import summed
from chirpflow.operators.ranking import with_global_rank
from chirpflow.session import read_table, ship_package

BUCKETS = 10_000
#: Bytes of a plane: one bit a bucket, in whole 64-bit words.
PLANE_BYTES = -(-BUCKETS // 64) * 8
PERCENT = 25
MIN_WORDS = 20
SEED = 7

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORDS_AT_ONCE = 1 << 16


def bucket_counts(text: bytes) -> tuple[int, np.ndarray]:
    """Words of a text, and how many of its words and word pairs fall into each bucket."""
    words = (m[0] for m in _WORD.finditer(text.lower()))
    n_words, last, counts = 0, [], np.zeros(BUCKETS, dtype=np.int64)
    while some := list(islice(words, _WORDS_AT_ONCE)):
        n_words += len(some)
        run = last + some
        features = some + [a + b" " + b for a, b in zip(run, run[1:])]
        hashes = np.fromiter(map(crc32, features), dtype=np.int64, count=len(features))
        counts += np.bincount(hashes % BUCKETS, minlength=BUCKETS)
        last = some[-1:]
    return n_words, counts


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits of the numbers, one row of packed bits each."""
    bits = np.zeros((planes, PLANE_BYTES * 8), dtype=np.uint8)
    bits[:, : len(numbers)] = (numbers >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits, axis=1)


def _planes_of(column: pa.Array) -> Iterator[np.ndarray]:
    for value in column:
        yield np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(-1, PLANE_BYTES)


def _with_planes(df: DataFrame) -> DataFrame:
    """Replace ``text``, the last column, by its words, features and planes of bucket counts."""
    ship_package(df.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, planes = [], [], []
            for text in batch.column(batch.num_columns - 1).cast(pa.binary()):
                n, counts = bucket_counts(text.as_py())
                words.append(n)
                features.append(int(counts.sum()))
                planes.append(bit_planes(counts, int(counts.max()).bit_length()).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(words, pa.int64()), pa.array(features, pa.int64()), pa.array(planes, pa.binary())],
                names=[*batch.schema.names[:-1], "n_words", "n_features", "planes"],
            )

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema[:-1])
    return df.mapInArrow(scan, f"{kept}n_words long, n_features long, planes binary")


def _bucket_totals(counted: DataFrame) -> np.ndarray:
    """Features in each bucket over all rows."""

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for planes in _planes_of(batch.column(0)):
            for j, bits in enumerate(np.unpackbits(planes, axis=1)[:, :BUCKETS]):
                total += bits.astype(np.int64) << j

    return summed(counted.select("planes"), add, BUCKETS)


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the documents, in thousandths."""
    all_documents, all_target = int(documents.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((int(t) + 1) * (all_documents + BUCKETS) / ((int(s) + 1) * (all_target + BUCKETS))))
            for s, t in zip(documents, target)
        ],
        dtype=np.int64,
    )


def total_gain(planes: np.ndarray, gain_planes: np.ndarray) -> int:
    """Sum of counts times gains, from their planes; the last gain plane holds the signs."""
    common = np.bitwise_count(planes.view(np.uint64)[:, None] & gain_planes.view(np.uint64)[None]).sum(axis=2, dtype=np.int64)
    powers = np.int64(1) << np.arange(len(gain_planes), dtype=np.int64)
    powers[-1] *= -1
    return int((common * powers * (np.int64(1) << np.arange(len(planes), dtype=np.int64))[:, None]).sum())


def _with_weights(counted: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``planes`` by the mean gain of a document's features, rounded down."""
    gain_planes = bit_planes(gains, int(np.abs(gains).max()).bit_length() + 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(batch.num_columns - 2).to_pylist()
            weights = [
                total_gain(planes, gain_planes) // n if n else 0
                for n, planes in zip(features, _planes_of(batch.column(batch.num_columns - 1)))
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(weights, pa.int64())], names=[*batch.schema.names[:-1], "weight"]
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counted.schema[:-1])
    return counted.mapInArrow(scan, f"{kept}, weight long")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Weigh all documents against the target texts and draw ``percent`` of those long enough.

    Takes ``doc_id, text`` and ``text``; other columns are ignored.  Returns
    doc_id, n_features, weight, score and rank: 1, 2, 3... by falling score,
    then doc_id; null for documents that are not drawn.  Null and empty texts
    have no features, weigh 0 and are never drawn; repeated rows each take
    part, with equal scores where they share a doc_id; an empty target gives
    gains that favour rare features.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    counted = written(_with_planes(documents.select("doc_id", text)), "bucket-planes")
    gains = bucket_gains(_bucket_totals(counted), _bucket_totals(_with_planes(target.select(text))))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    weighed = _with_weights(counted, gains).select(
        "doc_id",
        "n_features",
        "weight",
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible"),
    )
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features"), F.asc("weight")]
    drawn = percent * counted.where(F.col("n_words") >= min_words).count() // 100
    return with_global_rank(weighed, order, "place").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).cast("long").alias("rank")
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by how much their words are those of the benchmark, and draw a quarter."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
