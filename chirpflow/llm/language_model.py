"""Score documents with a weighted backoff automaton learned from the corpus.

The model has a state for every two words in a row, one for every word that
can precede another, and a root.  A state has an arc for each word seen after
it.  Its failure arc leads on to the state of its last word only, and from
there to the root, and hands over a share of the probability that shrinks as
the state is seen more often.  With ``c`` for counts in the learning
documents, N tokens and V distinct ones::

    root:       p(w)       = (c(w) + 1) / (N + V + 1)
    state h:    p(w | h)   = (c(h w) + k1 * p(w)) / (c(h) + k1)
    state g h:  p(w | g h) = (c(g h w) + k2 * p(w | h)) / (c(g h) + k2)

Each sums to one for any ``k1`` and ``k2``.  Used are those under which the
learning documents, each occurrence left out of its own counts, are likeliest.

The counts of a large corpus fit neither the driver nor a task.  Documents
are therefore packed into blocks of a few megabytes.  Each block sends the
hashes of its distinct words, pairs and triples to hash ranges, which add up
the blocks' counts and answer with the totals, so a block holds just the part
of the automaton that its own documents can visit.  A task adds up a bounded
number of blocks: more blocks are added up in stages, team by team, each with
finer hash ranges.  What is sent thus grows with the corpus times the number
of stages, and tasks stay about as large as a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.storage import written
from chirpflow.llm.word_hashes import SPACE_WORDS, hash_words, mix
from chirpflow.session import read_table, ship_package

BLOCK_BYTES = 8 << 20
#: Blocks that one stage adds up, about, and most ranges that it cuts the hashes into.
FAN_OUT = 256
#: Candidates for how many sightings the failure arc of a state counts as.
FAILURE_COUNTS = (0.5, 4.0, 32.0, 512.0, 1e5)

#: Pairs and triples keep 56 bits of their hashes, which shortens what blocks send.  Among 10**13 distinct
#: ones, about one in 7,000 then shares its count with another.
_GRAM_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
_END = np.uint64(0x5851F42D4C957F2D)
#: Runs of one, two and three tokens, by the number of tokens before the last.
_WORDS = 0
_KINDS = (0, 1, 2)


def _shrink(values: np.ndarray) -> bytes:
    """Compress numbers, byte by byte of equal weight; sorted hashes go as steps."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def _restore(data: bytes, dtype: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).reshape(-1)


class _Block:
    """The tokens of a block's documents: their words, each document closed by an end."""

    def __init__(self, docs: pa.StructArray, texts: bytes) -> None:
        learns = docs.field("learns").to_numpy(zero_copy_only=False).astype(bool)
        joined, ends = zstandard.ZstdDecompressor().decompress(texts), np.cumsum(docs.field("bytes").to_numpy()).tolist()
        texts = [joined[a:b] for a, b in zip([0, *ends], ends)]
        parts, counts = [], []
        for words in hash_words(texts, SPACE_WORDS):
            parts.append(np.insert(words.hashes, words.bounds[1:], _END))
            counts.append(np.diff(words.bounds) + 1)
        self.tokens = np.concatenate(parts)
        self.n_tokens = np.concatenate(counts)
        self.starts = np.cumsum(self.n_tokens) - self.n_tokens
        self.learns = np.repeat(learns, self.n_tokens)
        self.position = np.arange(len(self.tokens)) - np.repeat(self.starts, self.n_tokens)

    def _grams(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``kind + 1`` tokens, and which tokens end one."""
        grams = self.tokens
        for _ in range(kind):
            grams = mix(np.roll(grams, 1) * np.uint64(0x9E3779B97F4A7C15) + self.tokens)
        if kind:
            grams = grams & _GRAM_BITS
        inside = self.position >= kind
        return grams[inside], inside

    def counts(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct grams in order, and how often the learning documents hold each."""
        grams, inside = self._grams(kind)
        learned = self.learns[inside]
        learned = learned[order := np.argsort(grams)]
        grams = grams[order]
        first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
        return grams[first], np.add.reduceat(learned, first, dtype=np.uint64) if len(first) else first.astype(np.uint64)

    def spread(self, kind: int, totals: np.ndarray) -> np.ndarray:
        """The total of the gram that ends at each token, zero where a document is too young for one."""
        grams, inside = self._grams(kind)
        out = np.zeros(len(self.tokens))
        out[inside] = totals[np.unique(grams, return_inverse=True)[1]]
        return out


def _pack(df: DataFrame, block_bytes: int) -> DataFrame:
    """Gather rows of doc_id, learns, text into blocks, one row each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, TaskContext.get().partitionId() << 33

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_struct_array().combine_chunks()
            if isinstance(rows, pa.ChunkedArray):
                rows = rows.chunk(0)
            texts = rows.field("text").cast(pa.binary()).to_pylist()
            rows = pa.StructArray.from_arrays(
                [rows.field("doc_id"), rows.field("learns"), pa.array([len(t) for t in texts], pa.int64())],
                names=["doc_id", "learns", "bytes"],
            )
            docs = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
            packed = pa.array([zstandard.ZstdCompressor(level=3).compress(b"".join(texts))])
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([size]), docs, packed], names=["block", "bytes", "docs", "texts"]
            )

        for batch in batches:
            lengths = np.diff(np.frombuffer(batch.column("text").cast(pa.large_binary()).buffers()[1], np.int64)[: len(batch) + 1])
            start = 0
            for i, length in enumerate(lengths.tolist()):
                size += length + 1
                if size >= block_bytes:
                    held.append(batch.slice(start, i + 1 - start))
                    yield block()
                    held, size, number, start = [], 0, number + 1, i + 1
            if start < len(batch):
                held.append(batch.slice(start))
        if held:
            yield block()

    id_type = df.schema["doc_id"].dataType.simpleString()
    docs = f"array<struct<doc_id: {id_type}, learns: boolean, bytes: long>>"
    return df.mapInArrow(gather, f"block long, bytes long, docs {docs}, texts binary")


_ASKED_TYPE = "block long, kind int, part long, hashes binary, counts binary"
_TOTALS_TYPE = "block long, kind int, part long, totals binary"


def _cut(block: int, kind: int, distinct: np.ndarray, counts: np.ndarray, ranges: int) -> list[tuple]:
    """Rows of ``_ASKED_TYPE`` with sorted hashes and their counts, one for each hash range."""
    part = (distinct >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    edges = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
    return [
        (block, kind, int(part[a]), _shrink(np.diff(distinct[a:b], prepend=np.uint64(0))), _shrink(counts[a:b]))
        for a, b in zip(edges, [*edges[1:], len(distinct)])
    ]


def _asked(rows: list[tuple]) -> dict[str, pa.Array]:
    types = {"block": pa.int64(), "kind": pa.int32(), "part": pa.int64(), "hashes": pa.binary(), "counts": pa.binary()}
    return {name: pa.array([r[i] for r in rows], t) for i, (name, t) in enumerate(types.items())}


def _ask(blocks: DataFrame, ranges: int) -> DataFrame:
    """Every block's distinct hashes and learning counts, cut into hash ranges."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs, texts in zip(*(batch.column(c) for c in ("block", "docs", "texts"))):
                held = _Block(docs.values, texts.as_py())
                for kind in _KINDS:
                    yield pa.RecordBatch.from_pydict(_asked(_cut(number.as_py(), kind, *held.counts(kind), ranges)))

    return blocks.mapInArrow(ask, _ASKED_TYPE)


def _merge(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct hashes of all rows, their summed counts, and where each row's hashes stand among them."""
    hashes = [np.cumsum(_restore(h, np.uint64), dtype=np.uint64) for h in asked.column("hashes").to_pylist()]
    counts = np.concatenate([_restore(c, np.uint64) for c in asked.column("counts").to_pylist()])
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    sums = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.uint64)
    return distinct, sums, np.split(place, np.cumsum([len(h) for h in hashes])[:-1])


def _reply(asked: pa.Table, totals: np.ndarray, places: list[np.ndarray]) -> pa.Table:
    """Each row's totals, in the order of its hashes."""
    return asked.select(["block", "kind", "part"]).append_column(
        "totals", pa.array([_shrink(totals[p]) for p in places], pa.binary())
    )


def _answer(asked: pa.Table) -> pa.Table:
    """Add up one hash range over all blocks; the first reply also carries the range's own size."""
    _, totals, places = _merge(asked)
    first = np.arange(len(places)) == 0
    return (
        _reply(asked, totals, places)
        .append_column("distinct", pa.array(first * np.count_nonzero(totals)))
        .append_column("occurrences", pa.array(first * int(totals.sum())))
    )


def _answer_sender(asked: pa.Table, totals: pa.Table) -> pa.Table:
    """Hand the totals that a team received for a hash range on to its members."""
    received = [_restore(t, np.uint64) for t in totals.sort_by("slice").column("totals").to_pylist()]
    return _reply(asked, np.concatenate(received), _merge(asked)[2])


def _total_counts(asked: DataFrame, blocks: int, ranges: int, fan_out: int) -> tuple[DataFrame, int, int]:
    """Totals for all that the blocks ask about, the number of tokens and that of distinct ones."""
    if blocks <= fan_out:
        answers = written(
            asked.groupBy("kind", "part").applyInArrow(_answer, f"{_TOTALS_TYPE}, distinct long, occurrences long"),
            "gram-totals",
        )
        words = answers.where(F.col("kind") == _WORDS).agg(F.sum("occurrences"), F.sum("distinct")).first()
        return answers.drop("distinct", "occurrences"), words[0] or 0, words[1] or 0

    teams = math.ceil(blocks / fan_out)
    slices = min(teams, fan_out)

    def add(members: pa.Table) -> pa.Table:
        distinct, sums, _ = _merge(members)
        team, kind = members.column("team")[0].as_py(), members.column("kind")[0].as_py()
        return pa.table(_asked(_cut(team, kind, distinct, sums, ranges * slices)))

    asked = written(asked.withColumn("team", F.pmod(F.xxhash64("block"), F.lit(teams))), "gram-counts")
    members = asked.groupBy("team", "kind", "part")
    totals, n, v = _total_counts(members.applyInArrow(add, _ASKED_TYPE), teams, ranges * slices, fan_out)
    received = totals.select(
        F.col("block").alias("team"), "kind", F.expr(f"part div {slices}").alias("part"), F.col("part").alias("slice"), "totals"
    ).groupBy("team", "kind", "part")
    return written(members.cogroup(received).applyInArrow(_answer_sender, _TOTALS_TYPE), "gram-totals"), n, v


def _traverse(block: _Block, totals: dict[int, np.ndarray], n: int, v: int) -> dict[str, np.ndarray]:
    """Visit the states of each document and add up what its arcs cost.

    The failure counts are not chosen yet, so there is a sum for each pair of candidates.
    """
    word, pair, triple = (block.spread(kind, totals[kind]) for kind in _KINDS)
    one_word = np.where(block.position >= 1, np.roll(word, 1), 0)
    two_words = np.where(block.position >= 2, np.roll(pair, 1), 0)
    root = (word + 1) / (n + v + 1)

    learned = block.learns
    others = [np.maximum(c[learned] - 1, 0) for c in (pair, one_word, triple, two_words)]

    def costs(root, pair, one_word, triple, two_words) -> Iterator[np.ndarray]:
        for k1 in FAILURE_COUNTS:
            after_one = (pair + k1 * root) / (one_word + k1)
            for k2 in FAILURE_COUNTS:
                yield np.log10((triple + k2 * after_one) / (two_words + k2))

    return {
        "n_tokens": block.n_tokens,
        "n_known": np.add.reduceat((word > 0).astype(np.int64), block.starts),
        "base_score": np.add.reduceat(np.log10(root), block.starts),
        "sums": np.stack([np.add.reduceat(c, block.starts) for c in costs(root, pair, one_word, triple, two_words)], 1),
        "left_out": np.array([[c.sum() for c in costs(word[learned] / (n + v), *others)]]),
    }


def score_documents(
    documents: DataFrame, learns: Column, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
) -> DataFrame:
    """log10 probability of every document under the model of those where ``learns`` holds.

    Takes ``doc_id, text``; other columns are ignored.  Returns doc_id,
    learns, n_tokens (words and one end), n_known (tokens that occur in the
    learning documents), train_tokens, base_score (root state only) and
    score.  Null and empty texts are just an end; repeated rows are scored
    and counted each; without learning documents every token is unknown.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(
        "doc_id", F.coalesce(learns, F.lit(False)).alias("learns"), F.coalesce("text", F.lit("")).alias("text")
    )
    blocks = written(_pack(rows, block_bytes), "text-blocks")
    count, size = blocks.agg(F.count("*"), F.sum("bytes")).first()
    ranges = min(math.ceil(((size or 0) + 1) / block_bytes), fan_out)
    answers, n, v = _total_counts(_ask(blocks, ranges), count, ranges, fan_out)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, texts, parts in zip(*(batch.column(c) for c in ("docs", "texts", "parts"))):
                parts = parts.as_py()
                totals = {
                    kind: np.concatenate(
                        [np.zeros(0, np.uint64)]
                        + [_restore(p["totals"], np.uint64) for p in sorted(parts, key=lambda p: p["part"]) if p["kind"] == kind]
                    )
                    for kind in _KINDS
                }
                found = _traverse(_Block(docs.values, texts.as_py()), totals, n, v)
                lists = [*found.pop("sums")], [*found.pop("left_out")] + [None] * (len(docs.values) - 1)
                yield pa.RecordBatch.from_arrays(
                    [docs.values.field("doc_id"), docs.values.field("learns")]
                    + [pa.array(x) for x in found.values()]
                    + [pa.array(x, pa.list_(pa.float64())) for x in lists],
                    names=["doc_id", "learns", *found, "sums", "left_out"],
                )

    parts = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "part", "totals")).alias("parts"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    visited = written(
        blocks.join(parts, "block").select("docs", "texts", "parts").mapInArrow(
            score,
            f"doc_id {id_type}, learns boolean, n_tokens long, n_known long, base_score double, "
            "sums array<double>, left_out array<double>",
        ),
        "document-sums",
    )
    likeliest = (
        visited.where(F.col("left_out").isNotNull())
        .select(F.posexplode("left_out").alias("cell", "log"))
        .groupBy("cell")
        .agg(F.sum("log").alias("log"))
        .collect()
    )
    chosen = max(likeliest, key=lambda r: (r["log"], r["cell"]), default={"cell": 0})["cell"]
    return visited.select(
        "doc_id",
        "learns",
        "n_tokens",
        "n_known",
        F.lit(n).cast("long").alias("train_tokens"),
        "base_score",
        F.col("sums")[chosen].alias("score"),
    )


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in seven, by a checksum of its id, is kept from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(documents, ~held_out).select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
