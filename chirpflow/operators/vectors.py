"""Word vectors: indexing, alignment to vocabulary ids, and embedding.

The vector file may repeat a word.  :func:`index_word_vectors` keeps one
row per word, numbered by the word's first accepted line and holding its
last accepted vector.  Vocabulary ids and vector rows come from different
files, so :func:`id_vectors` aligns them by joining on the token: id ``i``
is the token on vocabulary line ``i`` (trimmed) and gets that token's
vector, or zeros when it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.text import trim_space
from chirpflow.operators.encode import BROADCAST_LIMIT_BYTES, bounded_broadcast, fits_broadcast
from chirpflow.operators.ranking import with_global_rank
from chirpflow.sources.lines import load_word_vectors, parse_vector_lines


def index_word_vectors(vector_lines: DataFrame, dim: int = 25) -> DataFrame:
    """``(token, token_id, vector)``: one row per distinct accepted word.

    ``token_id`` is the dense rank of the word's first accepted line; the
    vector comes from its last accepted line.
    """
    accepted, _ = load_word_vectors(vector_lines, dim)
    words = accepted.groupBy("token").agg(
        F.min("line_no").alias("_first"),
        F.max_by("vector", "line_no").alias("vector"),
    )
    ranked = with_global_rank(words, ["_first"], "_rank")
    return ranked.select("token", F.col("_rank").cast("int").alias("token_id"), "vector")


def last_vectors(vector_lines: DataFrame, dim: int = 25) -> DataFrame:
    """``(token, vector)``: each accepted word's vector from its last line."""
    accepted, _ = load_word_vectors(vector_lines, dim)
    return accepted.groupBy("token").agg(F.max_by("vector", "line_no").alias("vector"))


def vector_stats(vector_lines: DataFrame, dim: int = 25) -> DataFrame:
    """Lines, accepted lines, distinct words and value counts of the file."""
    parsed = parse_vector_lines(vector_lines, dim)
    accepted = F.col("reason").isNull()
    return parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(accepted).alias("accepted"),
        F.count_distinct(F.when(accepted, F.col("token"))).alias("words"),
        F.min_by(F.when(F.col("token") == "the", F.col("width")),
                 F.when(F.col("token") == "the", F.col("line_no"))).cast("int").alias("width"),
        F.min("width").cast("int").alias("min_width"),
        F.max("width").cast("int").alias("max_width"),
    )


def id_vectors(vocab_lines: DataFrame, vector_lines: DataFrame, dim: int = 25) -> DataFrame:
    """``(token_id, token, vector)`` for every vocabulary line.

    The vector is the line's trimmed token's vector in the index, or
    ``dim`` zeros when the token has none.
    """
    # Kept, as measuring the vectors and joining them would each parse the whole file.
    vectors = last_vectors(vector_lines, dim).persist()
    ids = vocab_lines.select(
        F.col("line_no").cast("int").alias("token_id"), trim_space("line").alias("token")
    )
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return ids.join(bounded_broadcast(vectors), "token", "left").select(
        "token_id", "token", F.coalesce("vector", zeros).alias("vector")
    )


#: Share of all positions above which an id counts as common; at most 1 / share ids can.
COMMON_SHARE = 0.001


def common_ids(positions: DataFrame) -> list[int]:
    """Ids that each hold over a thousandth of all positions, such as that of padding."""
    counts = positions.groupBy("token_id").agg(F.count(F.lit(1)).alias("n")).persist()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = counts.where((F.col("n") > total * COMMON_SHARE) & F.col("token_id").isNotNull()).collect()
    counts.unpersist()
    return sorted(r.token_id for r in rows)


def with_vectors(positions: DataFrame, vectors: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add each position's ``vector``, null for ids without one.

    A table within the limit is broadcast.  Of a larger one only the vectors of
    common ids are; all other positions are shuffled to theirs, and no id is
    common enough among them to fill a task.
    """
    if fits_broadcast(vectors, limit_bytes):
        return positions.join(F.broadcast(vectors), "token_id", "left")
    common = F.coalesce(F.col("token_id").isin(common_ids(positions)), F.lit(False))
    return (
        positions.where(common)
        .join(F.broadcast(vectors.where(common)), "token_id", "left")
        .unionByName(positions.where(~common).join(vectors.where(~common), "token_id", "left"))
    )


def embed_features(
    records: DataFrame,
    vectors_by_id: DataFrame,
    dim: int = 25,
    keys: tuple[str, ...] = ("shard", "line_no"),
    features_col: str = "features",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """One row per record and position with the id's vector.

    Ids without a vocabulary line get zeros; padding is not masked.
    """
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    exploded = records.select(*keys, F.posexplode(features_col).alias("pos", "token_id"))
    return with_vectors(exploded, vectors_by_id.select("token_id", "vector"), limit_bytes).select(
        *keys, F.col("pos").cast("int").alias("pos"), "token_id",
        F.coalesce("vector", zeros).alias("vector"),
    )
