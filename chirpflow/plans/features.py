"""Jobs over exported feature records, word files, vectors and saved models.

Each job takes a Spark session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from chirpflow.operators import vectors as V
from chirpflow.operators.batches import assign_batches, epoch_order, split_counts
from chirpflow.operators.metrics import error_summary, log_loss_and_accuracy, misclassified
from chirpflow.operators.scoring import (
    VECTOR_BROADCAST_LIMIT,
    attach_vectors,
    embedding_matrix,
    score_with_vectors,
    vectors_fit_broadcast,
)
from chirpflow.session import read_table, ship_package, spread_for_cpu
from chirpflow.sources import features as FS
from chirpflow.sources.lines import special_ids, load_stop_words, load_vocabulary, load_word_vectors
from chirpflow.sources.weights import load_weights

DIM = 25
LENGTH = 100
RECORD_KEYS = ("shard", "line_no")


def feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = FS.read_feature_shards(spread_for_cpu(read_table(spark, data_dir, "feature_lines")))
    return accepted


def valid_feature_records(spark: SparkSession, data_dir: str, n: int = LENGTH) -> DataFrame:
    return FS.valid_records(feature_records(spark, data_dir), n)


def vectors_by_id(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    """Vector of every vocabulary line's token, zeros when it has none."""
    return V.id_vectors(
        read_table(spark, data_dir, "vocab_lines"), read_table(spark, data_dir, "vector_lines"), dim
    )


# --- word files --------------------------------------------------------------

# Trimming as str.strip does: Unicode space separators and ASCII controls.
_TRIM_SQL = r"regexp_replace(line, '^[\p{Z}\t\n\x0b\f\r\x1c-\x1f\x85]+|[\p{Z}\t\n\x0b\f\r\x1c-\x1f\x85]+$', '', 'g')"

# The vocabulary in SQL, for checking the job (cap 2,000,000).
LOAD_VOCABULARY_SQL = f"""
SELECT {_TRIM_SQL} AS token, min(line_no)::INTEGER AS token_id
FROM vocab_lines
WHERE line_no < 2000000
GROUP BY 1
"""

# The stop words in SQL, for checking the job.
LOAD_STOP_WORDS_SQL = f"""
SELECT DISTINCT {_TRIM_SQL} AS word FROM stop_lines
"""


def load_vocabulary_job(spark: SparkSession, data_dir: str, cap: int = 2_000_000) -> DataFrame:
    vocab = load_vocabulary(read_table(spark, data_dir, "vocab_lines"), cap)
    special_ids(vocab)
    return vocab


def load_stop_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stop_words(read_table(spark, data_dir, "stop_lines"))


# Vector lines split on whitespace in SQL, for checking the vector jobs.
_VECTOR_PIECES_SQL = """
WITH pieces AS (
  SELECT line_no, regexp_split_to_array(trim(line, ' \t\n\r\f\v'), '\\s+') AS p FROM vector_lines
), parsed AS (
  SELECT line_no, p[1] AS token, len(p) - 1 AS width,
         list_transform(p[2:], lambda x: TRY_CAST(x AS FLOAT)) AS vec,
         list_bool_and(list_transform(p[2:],
           lambda x: regexp_full_match(x, '(?i)[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)'))) AS numeric
  FROM pieces
), accepted AS (
  SELECT line_no, token, vec AS vector FROM parsed WHERE width = 25 AND coalesce(numeric, true)
)
"""

# Accepted vector lines in SQL.
LOAD_WORD_VECTORS_SQL = _VECTOR_PIECES_SQL + "SELECT line_no, token, vector FROM accepted"

# Words numbered by first accepted line, with their last vector, in SQL.
INDEX_WORD_VECTORS_SQL = _VECTOR_PIECES_SQL + """
SELECT token, (rank() OVER (ORDER BY first_line) - 1)::INTEGER AS token_id, vector FROM (
  SELECT token, min(line_no) AS first_line, arg_max(vector, line_no) AS vector
  FROM accepted GROUP BY token
)
"""

# The vector file summary in SQL.
VECTOR_STATS_SQL = _VECTOR_PIECES_SQL + """
SELECT count(*) AS lines,
       count(*) FILTER (WHERE width = 25 AND coalesce(numeric, true)) AS accepted,
       count(DISTINCT token) FILTER (WHERE width = 25 AND coalesce(numeric, true)) AS words,
       arg_min(width, line_no) FILTER (WHERE token = 'the')::INTEGER AS width,
       min(width)::INTEGER AS min_width,
       max(width)::INTEGER AS max_width
FROM parsed
"""


def load_word_vectors_job(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    accepted, _ = load_word_vectors(read_table(spark, data_dir, "vector_lines"), dim)
    return accepted


def rejected_vector_lines(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    _, rejected = load_word_vectors(read_table(spark, data_dir, "vector_lines"), dim)
    return rejected


def index_word_vectors_job(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    return V.index_word_vectors(read_table(spark, data_dir, "vector_lines"), dim)


def vector_stats_job(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    return V.vector_stats(read_table(spark, data_dir, "vector_lines"), dim)


# --- feature records ----------------------------------------------------------


def read_feature_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_records(spark, data_dir)


def rejected_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejected = FS.read_feature_shards(read_table(spark, data_dir, "feature_lines"))
    return rejected


# Accepted records whose features are missing or not 100 long, in SQL.
CHECK_FEATURE_LENGTHS_SQL = """
WITH parsed AS (
  SELECT shard, line_no, CASE WHEN json_valid(line) THEN line END AS j FROM feature_lines
), accepted AS (
  SELECT shard, line_no, j FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND coalesce(json_type(j, '$.sentiment'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(j, '$.twitterid'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(j, '$.features'), 'NULL') IN ('ARRAY', 'NULL')
    AND coalesce(list_bool_and(list_transform(json_extract(j, '$.features[*]'),
          lambda e: json_type(e) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(e AS INTEGER) IS NOT NULL)), true)
)
SELECT shard, line_no, TRY_CAST(json_extract_string(j, '$.twitterid') AS BIGINT) AS twitterid,
       CASE WHEN json_type(j, '$.features') = 'ARRAY'
            THEN json_array_length(j, '$.features')::INTEGER END AS n_features
FROM accepted
WHERE json_type(j, '$.features') IS DISTINCT FROM 'ARRAY'
   OR json_array_length(j, '$.features') <> 100
"""


def check_feature_lengths(
    spark: SparkSession, data_dir: str, n: int = LENGTH, strict: bool = False
) -> DataFrame:
    return FS.check_feature_length(feature_records(spark, data_dir), n, strict)


# Valid feature records per split in SQL: JSON objects whose ids and
# labels are integers (or null) and whose features are 100 integers.
SPLIT_STATS_SQL = """
WITH parsed AS (
  SELECT shard, CASE WHEN json_valid(line) THEN line END AS j FROM feature_lines
), typed AS (
  SELECT shard, j FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND coalesce(json_type(j, '$.sentiment'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND coalesce(json_type(j, '$.twitterid'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND json_type(j, '$.features') = 'ARRAY'
    AND json_array_length(j, '$.features') = 100
    AND list_bool_and(list_transform(json_extract(j, '$.features[*]'),
          lambda e: json_type(e) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(e AS INTEGER) IS NOT NULL))
)
SELECT split_part(shard, '/', 1) AS split, count(*) AS rows,
       ceil(count(*) / 1000)::BIGINT AS batches_reported,
       floor(count(*) / 1000)::BIGINT AS full_batches
FROM typed GROUP BY 1
"""


def split_stats(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    return split_counts(valid_feature_records(spark, data_dir), batch_size)


def batch_assignment(
    spark: SparkSession,
    data_dir: str,
    split: str = "train",
    batch_size: int = 1000,
    mode: str | None = None,
) -> DataFrame:
    mode = mode or ("training" if split == "train" else "evaluation")
    records = valid_feature_records(spark, data_dir).where(F.col("split") == split).select("shard", "line_no")
    return assign_batches(records, batch_size, mode == "training").select(
        "shard", "line_no", "batch_id", "row_in_batch"
    )


def epoch_schedule(
    spark: SparkSession,
    data_dir: str,
    split: str = "train",
    batch_size: int = 1000,
    epochs: int = 10,
    seed: int = 12345,
    mode: str | None = None,
) -> DataFrame:
    mode = mode or ("training" if split == "train" else "evaluation")
    rows = valid_feature_records(spark, data_dir).where(F.col("split") == split).count()
    # Training drops an incomplete last batch.
    batches = rows // batch_size if mode == "training" else -(-rows // batch_size)
    return epoch_order(spark.range(batches).toDF("batch_id"), epochs, seed, mode == "training")


def embed_features_job(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    return V.embed_features(valid_feature_records(spark, data_dir), vectors_by_id(spark, data_dir, dim), dim)


# --- fixed-weight convolution features -------------------------------------------

_ACTIVATION_SCHEMAS = {
    "windows": ("pos", "activations"),
    "pairs": ("pair", "pooled"),
    "document": (None, "pooled"),
}


# Records convolved at a time: about 80 MB of activations per 1,000 records.
_CONV_CHUNK = 500


def conv_features(
    spark: SparkSession, data_dir: str, mode: str, version: int = 2, dim: int = DIM,
    broadcast_limit: int = VECTOR_BROADCAST_LIMIT,
) -> DataFrame:
    """Width-2 filter activations of the saved model, per window or pooled.

    ``mode`` is ``windows`` (every full window), ``pairs`` (maximum over
    non-overlapping pairs of windows) or ``document`` (maximum over all).  A
    vector table above ``broadcast_limit`` bytes is joined to the records.
    """
    weights = load_weights(read_table(spark, data_dir, "model_weights"), "cnn", version)
    table = vectors_by_id(spark, data_dir, dim)
    records = valid_feature_records(spark, data_dir).select("shard", "line_no", "features")
    shared = {
        "kernel": weights["conv_kernel"].astype(np.float64),
        "bias": weights["conv_bias"][0].astype(np.float64),
    }
    if vectors_fit_broadcast(table, dim, broadcast_limit):
        # The added last row serves every id that has no vector.
        shared["embedding"] = np.vstack([embedding_matrix(table, dim), np.zeros((1, dim), np.float32)])
        records = spread_for_cpu(records)
    else:
        records = attach_vectors(records, table, dim).drop("features")
    ship_package(spark)
    weights_of = spark.sparkContext.broadcast(shared)
    index_col, value_col = _ACTIVATION_SCHEMAS[mode]
    fields = [StructField("shard", StringType()), StructField("line_no", LongType())]
    if index_col:
        fields.append(StructField(index_col, IntegerType()))
    fields.append(StructField(value_col, ArrayType(DoubleType())))

    def inputs(pdf, p):
        if "embedding" not in p:
            return np.stack([np.stack(v) for v in pdf["_vectors"]]).astype(np.float64)
        ids = np.stack(pdf["features"].to_numpy()).astype(np.int64)
        last = len(p["embedding"]) - 1
        return p["embedding"][np.where((ids >= 0) & (ids < last), ids, last)].astype(np.float64)

    def run(batches):
        p = weights_of.value
        for batch in batches:
            for start in range(0, len(batch), _CONV_CHUNK):
                pdf = batch.iloc[start : start + _CONV_CHUNK]
                x = inputs(pdf, p)
                act = np.maximum(np.concatenate([x[:, :-1], x[:, 1:]], axis=2) @ p["kernel"] + p["bias"], 0.0)
                if mode == "pairs":
                    pairs = act.shape[1] // 2
                    act = act[:, : 2 * pairs].reshape(len(pdf), pairs, 2, -1).max(axis=2)
                elif mode == "document":
                    act = act.max(axis=1, keepdims=True)
                per = act.shape[1]
                out = {
                    "shard": np.repeat(pdf["shard"].to_numpy(), per),
                    "line_no": np.repeat(pdf["line_no"].to_numpy(), per),
                }
                if index_col:
                    out[index_col] = np.tile(np.arange(per, dtype=np.int32), len(pdf))
                out[value_col] = list(act.reshape(-1, act.shape[2]))
                yield pd.DataFrame(out)

    found = records.mapInPandas(run, StructType(fields))
    # Arrow hands NaN over as null; activations have no other nulls.
    repaired = F.transform(value_col, lambda v: F.coalesce(v, F.lit(float("nan"))))
    return found.withColumn(value_col, repaired)


def ngram_filter_features(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    return conv_features(spark, data_dir, "windows", version)


def pair_pooling(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    return conv_features(spark, data_dir, "pairs", version)


def document_pooling(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    return conv_features(spark, data_dir, "document", version)


# --- fixed-weight scores ------------------------------------------------------------


def cnn_scores(spark: SparkSession, data_dir: str, version: int = 2, dim: int = DIM) -> DataFrame:
    """Positive-class probability of the saved CNN for every valid record."""
    weights = load_weights(read_table(spark, data_dir, "model_weights"), "cnn", version)
    records = valid_feature_records(spark, data_dir).select(
        "shard", "line_no", "twitterid", "features"
    )
    scored = score_with_vectors(
        records, "cnn", weights, vectors_by_id(spark, data_dir, dim), dim
    )
    return scored.select("shard", "line_no", "twitterid", "probability")


def eval_scores(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """Eval records with label, tweet and the saved CNN's probability."""
    weights = load_weights(read_table(spark, data_dir, "model_weights"), "cnn", version)
    records = valid_feature_records(spark, data_dir).where(F.col("shard").startswith("eval/"))
    return score_with_vectors(
        records, "cnn", weights, vectors_by_id(spark, data_dir, DIM), DIM
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    return log_loss_and_accuracy(eval_scores(spark, data_dir, version), "probability", "label")


def audited_eval(spark: SparkSession, data_dir: str, version: int = 2, n: int = 500) -> DataFrame:
    """The first ``n`` eval records by shard and line, with 1-based position."""
    records = valid_feature_records(spark, data_dir).where(F.col("shard").startswith("eval/"))
    # Only the n first rows reach the one task that numbers them.
    order = Window.orderBy("shard", "line_no")
    ranked = records.orderBy("shard", "line_no").limit(n).withColumn(
        "position", F.row_number().over(order).cast("long")
    )
    weights = load_weights(read_table(spark, data_dir, "model_weights"), "cnn", version)
    return score_with_vectors(ranked, "cnn", weights, vectors_by_id(spark, data_dir, DIM), DIM)


def audit_eval_errors(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    return misclassified(audited_eval(spark, data_dir, version)).select(
        "position", "probability", "label", "tweet"
    )


def eval_error_summary(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    return error_summary(audited_eval(spark, data_dir, version))
