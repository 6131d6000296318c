"""Cut ordered groups of documents into shards whose largest is as small as possible.

Documents with equal texts form one group that stays together.  Groups are
ordered by a hash of their text, and each shard is a run of that order.  The
smallest capacity with which a greedy pass needs no more than the wanted
number of shards is found by binary search; cutting greedily at that capacity
gives the shards.

The driver never holds all groups.  It starts from a histogram of the order
and asks for finer rows only where a cut may fall: bounds on each cut follow
from treating a histogram row as indivisible (too early) or as freely
divisible (too late).  It ends when every row between those bounds is one
group, so the cuts are those of the full list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.storage import written
from chirpflow.operators.ranking import with_global_rank
from chirpflow.session import read_table

SHARDS = 16
#: Histogram rows that one refinement brings to the driver, about.
HISTOGRAM_ROWS = 1 << 16


@dataclass
class Histogram:
    """Runs of the ordered groups: first and last key, total size, number of groups."""

    first: np.ndarray
    last: np.ndarray
    size: np.ndarray
    groups: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.size)])


def greedy_cuts(histogram: Histogram, capacity: int, shards: int, divisible: bool = False) -> np.ndarray:
    """Size before the end of each shard when every shard takes all it can.

    With ``divisible``, runs of several groups may be cut anywhere.
    """
    ends, cuts, at = histogram.ends, [], 0
    for _ in range(shards):
        row = int(np.searchsorted(ends, at + capacity, side="right")) - 1
        if row < len(histogram.size) and divisible and histogram.groups[row] > 1:
            at += capacity
        else:
            at = max(at, int(ends[row]))
        cuts.append(at)
    return np.array(cuts)


def smallest_capacity(histogram: Histogram, shards: int) -> int:
    """Smallest capacity with which a greedy pass fits all runs into the shards."""
    total = int(histogram.size.sum())
    low, high = max(-(-total // shards), int(histogram.size.max(initial=0))), total
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(histogram, middle, shards)[-1] == total:
            high = middle
        else:
            low = middle + 1
    return low


def _runs(groups: DataFrame, shift: int) -> Histogram:
    rows = (
        groups.groupBy(F.shiftright("key", shift).alias("run"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count(F.lit(1)))
        .orderBy("run")
        .toPandas()
    )
    return Histogram(*(rows.iloc[:, i].to_numpy(np.int64) for i in range(1, 5)))


def _finer(groups: DataFrame, runs: Histogram, near: np.ndarray, coarse: int, shift: int) -> Histogram:
    """The histogram with the rows in ``near``, and those between them, read again with ``shift``.

    Groups are found by their row in the first histogram, an equality join,
    and by the range of keys wanted within it.
    """
    rows, place = np.unique(runs.first[near] >> coarse, return_inverse=True)
    low, high = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), np.iinfo(np.int64).min)
    np.minimum.at(low, place, runs.first[near])
    np.maximum.at(high, place, runs.last[near])
    at = np.minimum(np.searchsorted(rows, runs.first >> coarse), len(rows) - 1)
    again = (rows[at] == runs.first >> coarse) & (runs.first >= low[at]) & (runs.last <= high[at])
    ranges = groups.sparkSession.createDataFrame(
        list(zip(rows.tolist(), low.tolist(), high.tolist())), "row long, low long, high long"
    )
    wanted = (F.shiftright("key", coarse) == F.col("row")) & F.col("key").between(F.col("low"), F.col("high"))
    fine = _runs(groups.join(F.broadcast(ranges), wanted, "left_semi"), shift)
    columns = [np.concatenate([getattr(runs, c)[~again], getattr(fine, c)]) for c in ("first", "last", "size", "groups")]
    order = np.argsort(columns[0])
    return Histogram(*(c[order] for c in columns))


def shard_starts(groups: DataFrame, shards: int, histogram_rows: int = HISTOGRAM_ROWS) -> list[int]:
    """First key of each shard after the first; ``groups`` has distinct keys (long) and sizes."""
    coarse = shift = 64 - histogram_rows.bit_length() + 1
    runs = _runs(groups, shift)
    if not len(runs.size):
        return []
    total = int(runs.size.sum())
    low = max(-(-total // shards), groups.agg(F.max("size")).first()[0])
    while True:
        high = smallest_capacity(runs, shards)
        early, late = greedy_cuts(runs, low, shards), np.minimum(greedy_cuts(runs, high, shards, True), total)
        near = ((runs.ends[:-1, None] <= late) & (runs.ends[1:, None] >= early)).any(axis=1)
        if not (near & (runs.groups > 1)).any():
            rows = np.searchsorted(runs.ends, greedy_cuts(runs, high, shards)[:-1])
            return [int(runs.first[r]) for r in rows if r < len(runs.first)]
        if runs.groups[near].sum() <= histogram_rows:
            shift = 0
        else:
            shift = max(0, shift - max(1, int(histogram_rows // near.sum()).bit_length() - 1))
        runs = _finer(groups, runs, near, coarse, shift)


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document a shard and a gapless place in it.

    Takes ``doc_id, text``; other columns are ignored.  Returns doc_id, size
    (UTF-8 bytes plus 1; 1 for null), text_crc32, shard and slot.  Null and
    empty texts are one group; repeated rows each get a place; a shard may
    stay empty when there are few groups or one of them is very large.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "document-sizes",
    )
    groups = written(rows.groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    starts = shard_starts(groups, shards)
    shard = sum((F.when(F.col("key") >= k, 1).otherwise(0) for k in starts), F.lit(0))
    placed = with_global_rank(rows.withColumn("shard", shard), ["shard", "key", "doc_id", "text_crc32"], "place")
    before, offset = 0, F.lit(0)
    for r in sorted(rows.groupBy(shard.alias("shard")).count().collect()):
        offset = F.when(F.col("shard") == r["shard"], before).otherwise(offset)
        before += r["count"]
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - offset).cast("long").alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write documents as Parquet, one folder per shard, rows of equal text together."""
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    sizes = documents.groupBy(key.alias("key")).agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size")
    )
    starts = shard_starts(written(sizes, "text-groups"), shards)
    shard = sum((F.when(key >= k, 1).otherwise(0) for k in starts), F.lit(0))
    documents.withColumn("shard", shard).repartitionByRange("shard", key).write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards whose largest holds as few bytes as possible."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
