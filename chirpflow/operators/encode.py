"""Token lists to vocabulary ids, and raw tweets to fixed-length features.

Encoding needs only its own row, so a vocabulary that fits in memory is
broadcast as a dictionary and looked up in Arrow batches, without a shuffle.
A larger one is joined: token lists are exploded with their positions, joined
to the vocabulary, and gathered back per row in position order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from chirpflow.functions import text as T
from chirpflow.sources.lines import special_ids

BROADCAST_LIMIT_BYTES = 512 << 20


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Whether the measured size (rows, string bytes and array items) is within the limit."""
    sizes = [F.coalesce(F.sum(_value_bytes(f)), F.lit(0)) for f in df.schema.fields]
    return df.select(sum(sizes, F.count(F.lit(1)) * 32)).first()[0] <= limit_bytes


def bounded_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is within the limit.

    Above the limit the frame is returned as is and Spark picks a shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, limit_bytes) else df


def _value_bytes(field):
    """Bytes of one value: strings by length, arrays by items, others 8."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return F.octet_length(value)
    if isinstance(field.dataType, ArrayType):
        if isinstance(field.dataType.elementType, StringType):
            return F.octet_length(F.array_join(value, "", "")) + 16 * F.size(value)
        return 8 * F.size(value)
    return F.lit(8)


MAX_DICTIONARY_TOKENS = 5_000_000


def encode_tokens(
    df: DataFrame,
    vocab: DataFrame,
    tokens_col: str = "tokens",
    ids_col: str = "ids",
    unknown_id: int | None = None,
    max_tokens: int | None = None,
    max_dictionary: int = MAX_DICTIONARY_TOKENS,
) -> DataFrame:
    """Replace ``tokens_col`` by ``ids_col``: exact, case-sensitive lookups.

    Unknown tokens get the id of ``<unknown>``; order and repeats are kept.
    Null token lists give null, empty ones an empty list.  With
    ``max_tokens`` only the first that many tokens are encoded.  A vocabulary
    of more than ``max_dictionary`` tokens is joined, with the same result.
    """
    if unknown_id is None:
        _, unknown_id = special_ids(vocab)
    if vocab.count() <= max_dictionary:
        tokens = F.col(tokens_col) if max_tokens is None else F.slice(tokens_col, 1, max_tokens)
        ids = dictionary_lookup(df.sparkSession, vocabulary_dictionary(vocab), unknown_id)
        return df.withColumn(ids_col, ids(tokens)).drop(tokens_col)
    lookup = bounded_broadcast(vocab.select("token", "token_id"))
    others = [c for c in df.columns if c != tokens_col]
    tokens = F.col(tokens_col)
    if max_tokens is not None:
        tokens = F.slice(tokens, 1, max_tokens)
    rows = df.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(*others).alias("_rest"),
        tokens.isNull().alias("_null"),
        tokens.alias("_tokens"),
    )
    exploded = rows.select(
        "_row", "_rest", "_null", F.posexplode_outer("_tokens").alias("_pos", "token")
    )
    joined = exploded.join(lookup, "token", "left")
    pair = F.when(
        F.col("_pos").isNotNull(),
        F.struct(F.col("_pos"), F.coalesce(F.col("token_id"), F.lit(unknown_id)).alias("id")),
    )
    grouped = joined.groupBy("_row").agg(
        F.first("_rest").alias("_rest"),
        F.first("_null").alias("_null"),
        F.sort_array(F.collect_list(pair)).alias("_pairs"),
    )
    ids = F.when(~F.col("_null"), F.col("_pairs.id"))
    return grouped.select(*[F.col(f"_rest.{c}").alias(c) for c in others], ids.alias(ids_col))


def featurize(
    df: DataFrame,
    vocab: DataFrame,
    stop_words: list[str],
    text_col: str = "tweet",
    features_col: str = "features",
    n: int = 100,
) -> DataFrame:
    """Add ``features_col``: exactly ``n`` ids per non-null text.

    Clean, tokenize, encode, then keep the first ``n`` ids or pad on the
    right with the ``<pad>`` id.  Only the first ``n`` tokens are looked up,
    since the rest are cut anyway.  Fails up front when the vocabulary
    lacks ``<pad>`` or ``<unknown>``.
    """
    pad_id, unknown_id = special_ids(vocab)
    tokens = df.withColumn("_tokens", T.tokenize(T.clean(F.col(text_col), stop_words)))
    encoded = encode_tokens(tokens, vocab, "_tokens", "_ids", unknown_id, max_tokens=n)
    return encoded.withColumn(features_col, T.pad("_ids", n, pad_id)).drop("_ids")


def tokens_after_cleaning(text_col: str, stop_words: list[str]):
    """Column of tokens of the cleaned text: the corpus-wide token stream."""
    return T.tokenize(T.clean(F.col(text_col), stop_words))


def dictionary_lookup(spark, dictionary: dict[str, int], unknown_id: int):
    """Function of a column of token lists that gives their id lists.

    Each Arrow batch looks its distinct tokens up once.
    """
    shared = spark.sparkContext.broadcast(dictionary)

    @F.arrow_udf("array<int>")
    def ids(tokens: pa.Array) -> pa.Array:
        table = shared.value
        distinct = tokens.flatten().dictionary_encode(null_encoding="encode")
        found = np.array([table.get(t, unknown_id) for t in distinct.dictionary.to_pylist()], np.int32)
        values = found[distinct.indices.to_numpy(zero_copy_only=False)]
        ends = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()), mask=tokens.is_null())

    return ids


def vocabulary_dictionary(vocab: DataFrame) -> dict[str, int]:
    """The vocabulary as a Python dict, for row-local encoding.

    The number of tokens is checked before collecting.
    """
    n = vocab.count()
    if n > MAX_DICTIONARY_TOKENS:
        raise ValueError(f"vocabulary of {n} tokens is too large to broadcast")
    return {r.token: r.token_id for r in vocab.select("token", "token_id").collect()}


def encode_list(tokens, lookup: dict[str, int], unknown_id: int, pad_id: int | None, n: int | None):
    """Ids of one token list; padded or cut to ``n`` when ``pad_id`` is given."""
    if tokens is None:
        return None
    head = tokens if n is None else tokens[:n]
    ids = [lookup.get(t, unknown_id) for t in head]
    if pad_id is not None and n is not None and len(ids) < n:
        ids.extend([pad_id] * (n - len(ids)))
    return ids
