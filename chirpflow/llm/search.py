"""Rank all documents for each search item by the terms that they share.

Only terms of the items can score, so a document is reduced to its bag: the
item terms that it holds, how often, and a number ``m`` that stands for its
length.  Documents with equal bags score alike for every item.  They form a
class, which is scored once and then expanded to its members by rising doc_id.

Items are taken in blocks of about ``BLOCK_TERMS`` terms.  A block's terms are
all that travels to the tasks, and each block is a pass over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.llm.storage import written
from chirpflow.llm.task_sums import summed
from chirpflow.llm.word_hashes import LETTER_WORDS, hash_words
from chirpflow.session import read_table, ship_package

RESULTS = 50
BLOCK_TERMS = 1 << 20
#: Numbers that a task holds at once while it scores.
_CELLS = 1 << 22

_HITS = pa.list_(pa.struct([("item", pa.int64()), ("score", pa.int64())]))
_BAG = np.dtype([("term", "<i4"), ("count", "<i4")])


@dataclass
class ItemBlock:
    """Sorted term hashes of some items, and the items that hold each term.

    The items of term t are ``holders[bounds[t]:bounds[t + 1]]``, as places in ``items``.
    """

    terms: np.ndarray
    items: np.ndarray
    holders: np.ndarray
    bounds: np.ndarray


def _item_terms(items: DataFrame) -> DataFrame:
    """Distinct terms of every item, as hashes; an item is known by the hash of its id."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in hash_words(batch.column(1).cast(pa.binary()).to_pylist(), LETTER_WORDS):
                counts = np.diff(words.bounds)
                rows = [np.repeat(keys[words.first : words.first + len(counts)], counts), words.hashes.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["item", "term"])

    ship_package(items.sparkSession)
    texts = items.select(F.xxhash64("item_id").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, "item long, term long").distinct()


def _block(item_terms: DataFrame) -> ItemBlock:
    pairs = item_terms.toPandas()
    terms, term = np.unique(pairs["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    items, item = np.unique(pairs["item"].to_numpy(np.int64), return_inverse=True)
    order = np.argsort(term, kind="stable")
    return ItemBlock(terms, items, item[order], np.searchsorted(term[order], np.arange(len(terms) + 1)))


def _with_bags(documents: DataFrame, block) -> DataFrame:
    """Replace ``text``, the last column, by the number of terms and the bag of item terms."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = block.value.terms
        for batch in batches:
            lengths, bags = [], []
            for words in hash_words(batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist(), LETTER_WORDS):
                counts = np.diff(words.bounds)
                lengths.append(counts)
                term = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hit = known[term] == words.hashes
                text = np.repeat(np.arange(len(counts)), counts)[hit]
                pairs, times = np.unique(text * len(known) + term[hit], return_counts=True)
                bag = np.empty(len(pairs), _BAG)
                bag["term"], bag["count"] = pairs % len(known), times
                ends = np.searchsorted(pairs, np.arange(len(counts) + 1) * len(known))
                bags += [bag[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate(lengths), pa.int64()), pa.array(bags, pa.binary())],
                names=[*batch.schema.names[:-1], "n_terms", "bag"],
            )

    return documents.mapInArrow(scan, f"doc_id {documents.schema[0].dataType.simpleString()}, n_terms long, bag binary")


def _add_bags(total: np.ndarray, batch: pa.RecordBatch) -> None:
    """Count each term once for every bag that holds it."""
    bags = np.frombuffer(b"".join(batch.column(0).to_pylist()), _BAG)
    total += np.bincount(bags["term"], minlength=len(total))


def _scores(block: ItemBlock, weights: np.ndarray, length: np.ndarray, bags: list[np.ndarray]) -> np.ndarray:
    """Scores of some classes (rows) for all items of the block (columns)."""
    bag = np.concatenate(bags)
    row = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    term, count = bag["term"].astype(np.int64), bag["count"].astype(np.int64)
    gain = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[row]))
    held = block.bounds[term + 1] - block.bounds[term]
    place = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held) + np.repeat(block.bounds[term], held)
    cell = np.repeat(row * len(block.items), held) + block.holders[place]
    # Sums stay far below 2**53, where doubles are exact.
    sums = np.bincount(cell, np.repeat(gain, held), minlength=len(bags) * len(block.items))
    return sums.astype(np.int64).reshape(len(bags), -1)


def _parts(work: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``_CELLS`` of work each."""
    ends = np.cumsum(work)
    start = 0
    while start < len(work):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _CELLS, side="right")))
        yield start, end
        start = end


def _with_hits(classes: DataFrame, block, weights: np.ndarray, results: int) -> DataFrame:
    """Replace ``m`` and ``bag`` by the items for which a class may be among the best.

    A task drops a class for an item only when it has seen enough better ones.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = block.value
        best = np.zeros((results, len(known.items)), dtype=np.int64)
        for batch in batches:
            length = batch.column(0).to_numpy()
            bags = [np.frombuffer(b.as_buffer(), _BAG) for b in batch.column(1)]
            work = np.array([(known.bounds[b["term"] + 1] - known.bounds[b["term"]]).sum() for b in bags]) + len(known.items)
            for start, end in _parts(work):
                scores = _scores(known, weights, length[start:end], bags[start:end])
                best = np.partition(np.concatenate([best, scores]), end - start, axis=0)[end - start :]
                row, item = np.nonzero((scores > 0) & (scores >= best.min(axis=0)))
                offsets = np.searchsorted(row, np.arange(end - start + 1)).astype(np.int32)
                found = pa.StructArray.from_arrays(
                    [pa.array(known.items[item]), pa.array(scores[row, item])], fields=list(_HITS.value_type)
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(start, end - start), pa.ListArray.from_arrays(pa.array(offsets), found)],
                    names=["members", "hits"],
                )

    members = classes.schema["members"].dataType.simpleString()
    return classes.select("m", "bag", "members").mapInArrow(
        scan, f"members {members}, hits array<struct<item: long, score: long>>"
    )


def _best(df: DataFrame, keys: list[str], order: list, results: int) -> DataFrame:
    """Number the first rows of each key; tasks drop the rest before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", place).where(F.col("rank") <= results)


def _search_block(documents: DataFrame, item_terms: DataFrame, results: int) -> DataFrame:
    spark = documents.sparkSession
    known = _block(item_terms)
    block = spark.sparkContext.broadcast(known)
    bags = written(_with_bags(documents, block), "document-bags")
    held = summed(bags.select("bag"), _add_bags, len(known.terms))
    n, all_terms = bags.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in held], dtype=np.int64)
    by_id = F.asc_nulls_last("doc_id")
    members = _best(
        bags.where(F.octet_length("bag") > 0).select(
            "doc_id", "bag", F.expr(f"100 - 50 + (50L * n_terms * {n}L) div {max(all_terms, 1)}L").alias("m")
        ).withColumn("class", F.xxhash64("m", "bag")),
        # The hash places a class; the bag itself keeps classes of equal hashes apart.
        ["class", "m", "bag"],
        [by_id],
        results,
    )
    classes = members.groupBy("class", "m", "bag").agg(F.collect_list(F.struct("doc_id")).alias("members"))
    hits = _with_hits(classes, block, weights, results).select("members", F.inline("hits"))
    return _best(hits.select("item", "score", F.inline("members")), ["item"], [F.desc("score"), by_id], results)


def search(documents: DataFrame, items: DataFrame, results: int = RESULTS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The best documents for each item: item_id, rank (from 1), doc_id and score.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Equal scores rank by rising doc_id, null last.  Only documents that share
    a term with the item are ranked, so an item without terms has no rows.
    Null and empty texts have no terms; repeated documents each take a rank;
    rows that share an item_id are one item with the terms of all.
    """
    terms = written(_item_terms(items), "item-terms")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_blocks = -(-terms.count() // block_terms)
    ids = items.select("item_id").distinct()
    found = None
    for b in range(n_blocks):
        chosen = terms.where(F.pmod("item", F.lit(n_blocks)) == b)
        if chosen.isEmpty():
            continue
        part = _search_block(rows, chosen, results)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return ids.limit(0).join(rows.select("doc_id").limit(0), F.lit(True)).select(
            "item_id", F.lit(1).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score")
        )
    return found.join(ids, F.col("item") == F.xxhash64("item_id")).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
