"""Find benchmark passages in training documents by winnowed fingerprints.

Of the k-grams in every window of ``window`` words, the one with the smallest
hash is kept, once for all neighbouring windows that choose it.  A span that a
document shares with a benchmark item makes both keep the same k-gram, so a
join of the kept k-grams misses no span of ``window`` words or more.  Each
k-gram that both sides kept is then extended to the words left and right of
it, and only windows that are equal word for word count.  Items shorter than
a window are searched as one k-gram of their own length.

A bit filter of the benchmark's k-grams (fixed size, whatever the size of
either table) travels to the tasks, so only document k-grams that may hit
enter the join.  A full filter costs time, never results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.storage import written
from chirpflow.llm.word_hashes import LETTER_WORDS, HashedWords, hash_words, ngram_hashes
from chirpflow.session import read_table, ship_package

WINDOW_WORDS = 10
KGRAM_WORDS = 6
FILTER_BITS = 27

_ANCHOR_TYPE = "array<struct<start: int, len: int, gram: long, run: array<long>>>"


def _kept_grams(words: HashedWords, inside: np.ndarray, length: int, window: int, kgram: int) -> list[np.ndarray]:
    """First and last window that keep a k-gram, and its hash; ``inside`` marks the windows to look at."""
    starts = np.flatnonzero(inside)
    if length < window:
        return [starts, starts, ngram_hashes(words.hashes, length, seed=length)[starts]]
    grams = ngram_hashes(words.hashes, kgram, seed=0)
    smallest, place = grams[starts], starts.copy()
    for shift in range(1, window - kgram + 1):
        other = grams[starts + shift]
        less = other < smallest
        smallest[less], place[less] = other[less], starts[less] + shift
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return [starts[first], starts[last], smallest[first]]


def _anchors(
    texts: list[bytes], lengths: list[int], window: int, kgram: int, bits: np.ndarray | None, whole_short: bool
) -> Iterator[list[np.ndarray]]:
    """Words and kept k-grams of each text, then start, length, hash, run size and runs of the k-grams.

    A run holds the words of all windows that keep the k-gram.
    """
    for words in hash_words(texts, LETTER_WORDS):
        counts = np.diff(words.bounds)
        text_of = np.repeat(np.arange(len(counts)), counts)
        text_end = words.last_word()
        found = []
        for length in lengths:
            inside = np.arange(len(text_end)) + length <= text_end
            if whole_short and length < window:
                inside &= counts[text_of] == length
            first, last, gram = _kept_grams(words, inside, length, window, kgram)
            if bits is not None:
                slot = gram & np.uint64(len(bits) * 64 - 1)
                passes = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                first, last, gram = first[passes], last[passes], gram[passes]
            found.append([first, np.full(len(first), length), gram, last - first + length])
        first, length, gram, size = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(text_of[first], kind="stable")
        first, length, gram, size = first[order], length[order], gram[order], size[order]
        run = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        text = text_of[first]
        kept = np.bincount(text, minlength=len(counts))
        yield [counts, kept, first - words.bounds[text], length, gram, size, words.hashes[run]]


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _with_anchors(df: DataFrame, lengths, window, kgram, bits, whole_short=False) -> DataFrame:
    """Replace ``text`` by its number of words and its kept k-grams that pass the filter."""
    ship_package(df.sparkSession)
    shared = None if bits is None else df.sparkSession.sparkContext.broadcast(bits)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()
            parts = list(_anchors(texts, lengths, window, kgram, None if shared is None else shared.value, whole_short))
            if not parts:
                continue
            n_words, kept, start, length, gram, size, run = (np.concatenate(c) for c in zip(*parts))
            anchors = pa.StructArray.from_arrays(
                [
                    pa.array(start, pa.int32()),
                    pa.array(length, pa.int32()),
                    pa.array(gram.view(np.int64)),
                    _lists(size, pa.array(run.view(np.int64))),
                ],
                names=["start", "len", "gram", "run"],
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n_words, pa.int64()), _lists(kept, anchors)],
                names=[*batch.schema.names[:-1], "n_words", "anchors"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema[:-1])
    return df.mapInArrow(scan, f"{kept}, n_words long, anchors {_ANCHOR_TYPE}")


def _extended(anchors: DataFrame, key: str) -> DataFrame:
    """The windows around each kept k-gram: ``key``, position and the hashes of their words."""
    windows = "transform(sequence(0, size(run) - len), i -> struct(start + i as pos, slice(run, i + 1, len) as words))"
    return anchors.select(key, F.inline(F.expr(windows)))


def _filter_bits(anchors: DataFrame, filter_bits: int) -> np.ndarray:
    """Bits of all benchmark k-grams: 2**filter_bits at most, in 64-bit words."""
    slot = F.col("gram").bitwiseAND(F.lit((1 << filter_bits) - 1))
    rows = (
        anchors.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (filter_bits - 6), dtype=np.uint64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _covered(spans: str) -> str:
    """SQL for the number of words in the union of ``spans`` (pos, len)."""
    start = "named_struct('words', 0L, 'reach', 0)"
    step = (
        "named_struct('words', acc.words + greatest(0, s.pos + s.len - greatest(acc.reach, s.pos)), "
        "'reach', greatest(acc.reach, s.pos + s.len))"
    )
    return f"aggregate(array_sort({spans}), {start}, (acc, s) -> {step}, acc -> acc.words)"


def _item_sets(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Benchmark windows with the key of the set of items that hold them, and the items of each set.

    Neighbouring windows of a passage mostly stand in the same items, so
    documents meet each set once, not each item at each window.
    """
    held = written(_extended(known, "item_id").select("item_id", "words").distinct(), "benchmark-windows")
    key = F.struct(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("item_id")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), "item_id")).alias("b"),
    )
    windows = written(held.groupBy("words").agg(key.alias("item_set")), "benchmark-item-sets")
    one_window = windows.groupBy("item_set").agg(F.min("words").alias("words"))
    return windows, held.join(one_window, "words").select("item_set", "item_id")


def text_key(text: str | Column) -> Column:
    """Hash that stands for a whole text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window of words with the benchmark, rows unchanged."""
    found = written(benchmark_hits(documents, benchmark).where("n_hit > 0").select("text_key").distinct(), "contaminated-texts")
    return documents.join(found, text_key(documents["text"]) == found["text_key"], "left_anti")


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    kgram: int = KGRAM_WORDS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Per document row: its words, the words inside benchmark windows, and the items.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns doc_id, text_key, n_words, n_hit and items (sorted item ids as
    strings).
    Null and empty texts have no words and never match; repeated documents
    each get a row; repeated items count once; an empty benchmark hits
    nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    short = _with_anchors(items, [window], window, kgram, None)
    lengths = sorted({r[0] for r in short.where(f"n_words between 1 and {window - 1}").select("n_words").distinct().collect()})
    lengths = [int(n) for n in lengths] + [window]
    known = written(
        _with_anchors(items, lengths, window, kgram, None, whole_short=True).select("item_id", F.inline("anchors")),
        "benchmark-grams",
    )
    windows, item_sets = _item_sets(known)
    rows = documents.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        text_key("text").alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    scanned = written(_with_anchors(rows, lengths, window, kgram, _filter_bits(known, filter_bits)), "document-grams")
    shared = (
        scanned.where(F.size("anchors") > 0)
        .select("row", F.inline("anchors"))
        .join(known.select("len", "gram").distinct(), ["len", "gram"], "left_semi")
    )
    hits = written(
        _extended(shared, "row")
        .join(windows, "words")
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("pos", F.size("words").alias("len"))).alias("spans"),
            F.array_sort(F.collect_set("item_set")).alias("item_sets"),
        )
        .select("row", F.expr(_covered("spans")).alias("n_hit"), "item_sets"),
        "document-hits",
    )
    named = (
        hits.select("item_sets")
        .distinct()
        .select("item_sets", F.explode("item_sets").alias("item_set"))
        .join(item_sets, "item_set")
        .groupBy("item_sets")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    hits = hits.join(named, "item_sets").drop("item_sets")
    return scanned.join(hits, "row", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats benchmark passages, and which items."""
    found = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
