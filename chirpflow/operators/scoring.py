"""Batch inference of a classifier over feature records.

Scores are computed in Arrow batches, to which only the features go: each task
runs the model's forward pass in NumPy over thousands of records at once.  The
model's weights are broadcast.  The word-vector table is broadcast with
them when its size (rows times width) is within a bound; above it, each
record's vectors are attached by a join (:func:`attach_vectors`) and only
the layer weights are broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.vectors import embed_features
from chirpflow.session import shared_dir, ship_package, spread_for_cpu
from chirpflow.training import networks as N
from chirpflow.training.layers import Sequences

VECTOR_BROADCAST_LIMIT = 1 << 30


def embedding_matrix(vectors_by_id: DataFrame, dim: int) -> np.ndarray:
    """Dense ``(max id + 1, dim)`` table from ``(token_id, vector)`` rows.

    Ids without a row get zeros.  The rows arrive as Arrow columns, so they
    take about twice the size of the table.
    """
    rows = vectors_by_id.where("token_id >= 0 and vector is not null").select("token_id", "vector").toArrow()
    ids = rows.column("token_id").to_numpy()
    table = np.zeros((int(ids.max()) + 1 if len(ids) else 0, dim), np.float32)
    start = 0
    for chunk in rows.column("vector").chunks:
        values = chunk.flatten().to_numpy(zero_copy_only=False)
        table[ids[start : start + len(chunk)]] = values.reshape(len(chunk), dim)
        start += len(chunk)
    return table


def vectors_fit_broadcast(vectors_by_id: DataFrame, dim: int, limit: int = VECTOR_BROADCAST_LIMIT) -> bool:
    """Whether the table of all ids takes at most ``limit`` bytes as doubles."""
    row = vectors_by_id.agg(F.count(F.lit(1)).alias("n"), F.max("token_id").alias("m")).first()
    rows = max(row["n"] or 0, -1 if row["m"] is None else row["m"] + 1)
    return rows * dim * 8 <= limit


def attach_vectors(
    records: DataFrame, vectors_by_id: DataFrame, dim: int, features_col: str = "features"
) -> DataFrame:
    """Records with ``_vectors``: each id's vector in position order, by a join.

    Rows are numbered and checkpointed first, so that both sides of the join
    agree on the numbers also when a task runs again.
    """
    shared_dir(records.sparkSession)
    numbered = records.withColumn("_record", F.monotonically_increasing_id()).checkpoint()
    gathered = (
        embed_features(numbered, vectors_by_id, dim, ("_record",), features_col)
        .groupBy("_record")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "vector"))).alias("_pv"))
        .select("_record", F.col("_pv.vector").alias("_vectors"))
    )
    return numbered.join(gathered, "_record", "left").drop("_record")


def _forward_from_vectors(kind, params, x, widths):
    layers, x = N.build(kind, widths), Sequences.of(x)
    for layer in layers[1:]:
        x = layer.forward(params, x, False, None)
    return x[:, 0]


def score_records(
    df: DataFrame,
    kind: str,
    params: dict[str, np.ndarray],
    features_col: str = "features",
    out_col: str = "probability",
    widths: dict | None = None,
    vectors_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the positive-class probability, dropout off.

    Rows with null or empty features get null.  With ``vectors_col`` the
    records carry their own vectors and ``params`` needs no embedding.
    """
    ship_package(df.sparkSession)
    df = df if df.isStreaming else spread_for_cpu(df)
    # The vector table keeps its type: only vectors that a record uses are widened.
    weights = df.sparkSession.sparkContext.broadcast(
        {k: np.asarray(v, None if k == "embedding" else np.float64) for k, v in params.items()}
    )

    @F.arrow_udf("double")
    def score(source: pa.Array) -> pa.Array:
        given = source.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) > 0
        probs = np.full(len(source), np.nan)
        if given.any():
            values = stacked(source.filter(pa.array(given)))
            if vectors_col:
                probs[given] = _forward_from_vectors(kind, weights.value, values.astype(np.float64), widths)
            else:
                probs[given] = N.predict(kind, weights.value, values.astype(np.int64), widths)
        return pa.array(probs, mask=~given)

    # Not to be run again for every use of its result.
    return df.withColumn(out_col, score.asNondeterministic()(vectors_col or features_col))


def stacked(lists: pa.Array) -> np.ndarray:
    """Lists of equal lengths, or lists of such lists, as one array."""
    shape = [len(lists)]
    while pa.types.is_list(lists.type):
        lengths = pc.unique(lists.value_lengths())
        if len(lengths) != 1:
            raise ValueError("lists have different lengths")
        shape.append(lengths[0].as_py())
        lists = lists.flatten()
    return lists.to_numpy(zero_copy_only=False).reshape(shape)


def restore_nan(df: DataFrame, col: str, flag: str = "_nan") -> DataFrame:
    """Turn flagged rows back into NaN: Arrow hands NaN over as null."""
    value = F.when(F.col(flag), F.lit(float("nan"))).otherwise(F.col(col))
    return df.withColumn(col, value).drop(flag)


def score_with_vectors(
    df: DataFrame,
    kind: str,
    params: dict[str, np.ndarray],
    vectors_by_id: DataFrame,
    dim: int,
    features_col: str = "features",
    out_col: str = "probability",
    widths: dict | None = None,
    broadcast_limit: int = VECTOR_BROADCAST_LIMIT,
) -> DataFrame:
    """Score with a vector table given as rows, broadcast or joined by size."""
    params = {k: v for k, v in params.items() if k != "embedding"}
    if vectors_fit_broadcast(vectors_by_id, dim, broadcast_limit):
        params["embedding"] = embedding_matrix(vectors_by_id, dim)
        return score_records(df, kind, params, features_col, out_col, widths)
    with_vectors = attach_vectors(df, vectors_by_id, dim, features_col)
    scored = score_records(with_vectors, kind, params, features_col, out_col, widths, "_vectors")
    return scored.drop("_vectors")


def label_of(prob) -> "F.Column":
    """``Positive!`` at or above 0.5, else ``Negative!``; NaN is negative."""
    prob = F.col(prob) if isinstance(prob, str) else prob
    return (
        F.when(prob.isNull(), F.lit(None))
        .when(~F.isnan(prob) & (prob >= 0.5), F.lit("Positive!"))
        .otherwise(F.lit("Negative!"))
    )
