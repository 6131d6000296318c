"""Jobs over the scoring request stream.

Requests are read with Structured Streaming from the request table's
files.  Cleaning and tokenizing run as JVM expressions; the vocabulary
lookup, padding and the model's forward pass run in one Arrow-batched
Python step with the serving vocabulary and weights broadcast, so every
stage is row-local and the streams need no aggregation before their
sinks.  Sinks are checkpointed: the JSON file sink commits each batch
once, and keyed tables merge each batch once, so a restart neither loses
nor repeats records.
"""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
    TimestampType,
)

from chirpflow.operators.encode import (
    bounded_broadcast,
    encode_list,
    tokens_after_cleaning,
    vocabulary_dictionary,
)
from chirpflow.operators.scoring import embedding_matrix, label_of, restore_nan
from chirpflow.plans.corpus import split_rows, stop_words, vocabulary
from chirpflow.plans.features import DIM, vectors_by_id
from chirpflow.session import (
    is_file,
    list_names,
    new_output_dir,
    path_exists,
    read_table,
    ship_package,
    spread_for_cpu,
    table_path,
)
from chirpflow.sources.lines import DEFAULT_CAP, SERVING_CAP, special_ids
from chirpflow.sources.weights import load_weights
from chirpflow.streaming import requests as R
from chirpflow.streaming.keyed_table import KeyedTable
from chirpflow.training import networks as N
from chirpflow.training.trainer import load_model

LOG_SCHEMA = (
    "request_id long, sent_at timestamp, sentiment string, tweet string, probability double, "
    "request_time_stamp timestamp, preprocess_time double, model_inference_time double"
)
LOG_COLUMNS = (
    "request_id", "sentiment", "tweet", "probability", "request_time_stamp",
    "preprocess_time", "model_inference_time",
)
REJECT_SCHEMA = "request_id long, sent_at timestamp, body string, reason string"

# JSON logs keep timestamps to the microsecond (the default keeps milliseconds).
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class ServingModel:
    """What scoring raw text needs: vocabulary, stop words and classifier."""

    def __init__(self, vocab: DataFrame, stop_words: list[str], params: dict,
                 kind: str = "cnn", n: int = 100, widths: dict | None = None):
        self.pad_id, self.unknown_id = special_ids(vocab)
        self.lookup = vocabulary_dictionary(vocab)
        self.stop_words = stop_words
        self.n = n
        self.kind = kind
        self.widths = widths
        self.params = {k: np.asarray(v, np.float64) for k, v in params.items()}


def request_features_model(spark: SparkSession, data_dir: str, cap: int = SERVING_CAP) -> ServingModel:
    """The serving vocabulary and stop words alone, for featurizing."""
    return ServingModel(vocabulary(spark, data_dir, cap), stop_words(spark, data_dir), {})


def fixed_weight_model(
    spark: SparkSession, data_dir: str, version: int = 2, cap: int = SERVING_CAP
) -> ServingModel:
    """The saved CNN of ``model_weights`` with the serving vocabulary.

    Only vectors of the vocabulary's first ``cap`` lines are loaded, since no
    other id can occur.
    """
    params = load_weights(read_table(spark, data_dir, "model_weights"), "cnn", version)
    vectors = vectors_by_id(spark, data_dir, DIM).where(F.col("token_id") < cap)
    params["embedding"] = embedding_matrix(vectors, DIM)
    return ServingModel(vocabulary(spark, data_dir, cap), stop_words(spark, data_dir), params)


def trained_model(spark: SparkSession, folder: str) -> ServingModel:
    """A classifier saved by a training job, from its version folder alone."""
    saved = load_model(spark, folder)
    return ServingModel(
        saved.vocabulary, saved.stop_words, saved.params, saved.kind, saved.length, saved.widths
    )


def request_stream(spark: SparkSession, requests_path: str, max_files: int | None = None) -> DataFrame:
    """Read request files as a stream; a single file is read from its folder."""
    reader = spark.readStream.schema(R.REQUEST_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "*" not in requests_path and is_file(spark, requests_path):
        folder, name = requests_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(requests_path)


def _with_tokens(accepted: DataFrame, model: ServingModel) -> DataFrame:
    """Tokens of each accepted request, with the rows spread over every core.

    Tokenizing and inference are CPU-heavy.  A stream's micro-batch may come
    from a single file split, so it is always spread; a batch frame only
    when it has fewer splits than cores.
    """
    if accepted.isStreaming:
        accepted = accepted.repartition(accepted.sparkSession.sparkContext.defaultParallelism)
    else:
        accepted = spread_for_cpu(accepted)
    return accepted.withColumn("_tokens", tokens_after_cleaning("tweet", model.stop_words))


def featurize_rows(accepted: DataFrame, model: ServingModel) -> DataFrame:
    """Add ``features`` by a broadcast dictionary lookup; row-local."""
    ship_package(accepted.sparkSession)
    sc = accepted.sparkSession.sparkContext
    lookup = sc.broadcast(model.lookup)
    unk, pad, n = model.unknown_id, model.pad_id, model.n
    tokens = _with_tokens(accepted, model)
    schema = StructType(
        [f for f in tokens.schema.fields if f.name != "_tokens"]
        + [StructField("features", ArrayType(IntegerType()))]
    )

    def run(batches):
        table = lookup.value
        for pdf in batches:
            pdf["features"] = [encode_list(t, table, unk, pad, n) for t in pdf.pop("_tokens")]
            yield pdf

    return tokens.mapInPandas(run, schema)


def score_rows(accepted: DataFrame, model: ServingModel) -> DataFrame:
    """Add ``probability``, the time it was ready, and preprocessing and inference times."""
    ship_package(accepted.sparkSession)
    sc = accepted.sparkSession.sparkContext
    shared = sc.broadcast((model.lookup, model.params))
    unk, pad, n, kind, widths = model.unknown_id, model.pad_id, model.n, model.kind, model.widths
    tokens = _with_tokens(accepted, model)
    extra = [
        StructField("probability", DoubleType()),
        StructField("request_time_stamp", TimestampType()),
        StructField("preprocess_time", DoubleType()),
        StructField("model_inference_time", DoubleType()),
        StructField("_nan", BooleanType()),
    ]
    schema = StructType([f for f in tokens.schema.fields if f.name != "_tokens"] + extra)

    def run(batches):
        table, params = shared.value
        for pdf in batches:
            rows = len(pdf)
            t0 = time.perf_counter()
            feats = [encode_list(t, table, unk, pad, n) for t in pdf.pop("_tokens")]
            ok = np.array([f is not None for f in feats], bool)
            t1 = time.perf_counter()
            probs = np.full(rows, np.nan)
            if ok.any():
                ids = np.asarray([f for f in feats if f is not None], np.int64)
                probs[ok] = N.predict(kind, params, ids, widths)
            t2 = time.perf_counter()
            pdf["probability"] = pd.array(np.where(ok, probs, np.nan), dtype="Float64")
            pdf["request_time_stamp"] = pd.Timestamp.now("UTC")
            pdf["preprocess_time"] = (t1 - t0) / max(rows, 1)
            pdf["model_inference_time"] = (t2 - t1) / max(rows, 1)
            pdf["_nan"] = ok & np.isnan(probs)
            yield pdf

    return restore_nan(tokens.mapInPandas(run, schema), "probability")


def predictions(requests: DataFrame, model: ServingModel) -> DataFrame:
    """Prediction records of the accepted requests (batch or stream)."""
    return R.prediction_records(score_rows(R.accepted_requests(requests), model))


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# --- streaming jobs ------------------------------------------------------------


def log_predictions(
    spark: SparkSession, requests_path: str, model: ServingModel, out_dir: str,
    max_files: int | None = None,
) -> None:
    """Score the stream into a JSON log and quarantine rejects, exactly once."""
    stream = request_stream(spark, requests_path, max_files)
    _run(
        predictions(stream, model).writeStream.format("json").options(**JSON_OPTIONS)
        .option("path", f"{out_dir}/log"),
        f"{out_dir}/_checkpoints/log",
    )
    _run(
        R.rejected_requests(stream).writeStream.format("json").options(**JSON_OPTIONS)
        .option("path", f"{out_dir}/rejects"),
        f"{out_dir}/_checkpoints/rejects",
    )


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).options(**JSON_OPTIONS).json(f"{out_dir}/log")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).options(**JSON_OPTIONS).json(f"{out_dir}/rejects")


def score_request_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: int = 2
) -> DataFrame:
    """Prediction log of the request stream, as read back from the sink."""
    out_dir = out_dir or new_output_dir(spark, "predictions")
    model = fixed_weight_model(spark, data_dir, version)
    log_predictions(spark, table_path(data_dir, "score_requests"), model, out_dir)
    return read_log(spark, out_dir).select(*LOG_COLUMNS)


def serve_saved_classifier(
    spark: SparkSession, requests_path: str, folder: str, out_dir: str
) -> DataFrame:
    """Score the request stream with the classifier saved in a version folder.

    Nothing is fitted: a missing or incomplete folder fails the job.  Returns
    the prediction log under ``out_dir``, which a restart continues; rejected
    requests are set aside beside it.
    """
    log_predictions(spark, requests_path, trained_model(spark, folder), out_dir)
    return read_log(spark, out_dir).select("request_id", "tweet", "probability", "sentiment")


def stream_featurize_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model input ids of every accepted request, written by a stream."""
    out_dir = out_dir or new_output_dir(spark, "request-features")
    model = request_features_model(spark, data_dir)
    stream = request_stream(spark, table_path(data_dir, "score_requests"))
    rows = featurize_rows(R.accepted_requests(stream), model).select(
        "request_id", "sent_at", "tweet", "features"
    )
    _run(
        rows.writeStream.format("json").options(**JSON_OPTIONS).option("path", f"{out_dir}/features"),
        f"{out_dir}/_checkpoints/features",
    )
    return spark.read.schema(
        "request_id long, sent_at timestamp, tweet string, features array<int>"
    ).options(**JSON_OPTIONS).json(f"{out_dir}/features")


def batch_featurize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ids as :func:`stream_featurize_requests`, by the batch join."""
    from chirpflow.operators.encode import featurize

    vocab = vocabulary(spark, data_dir, SERVING_CAP)
    accepted = R.accepted_requests(read_table(spark, data_dir, "score_requests"))
    return featurize(accepted, vocab, stop_words(spark, data_dir)).select(
        "request_id", "sent_at", "tweet", "features"
    )


# --- merged tables ---------------------------------------------------------------


def _latest_snapshot(table_dir: str, below: int | None = None, spark: SparkSession | None = None) -> str | None:
    """The newest committed snapshot folder, optionally older than ``below``."""
    spark = spark or SparkSession.getActiveSession()
    ids = []
    for name in list_names(spark, table_dir):
        if name.startswith("snapshot=") and path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            k = int(name.split("=", 1)[1])
            if below is None or k < below:
                ids.append(k)
    return f"{table_dir}/snapshot={max(ids):012d}" if ids else None


def upsert_prediction_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: int = 2
) -> DataFrame:
    """Prediction records merged into a table keyed by ``request_id``."""
    out_dir = out_dir or new_output_dir(spark, "prediction-table")
    model = fixed_weight_model(spark, data_dir, version)
    stream = request_stream(spark, table_path(data_dir, "score_requests"))
    records = predictions(stream, model).select(
        "request_id", "sentiment", "tweet", "probability", "request_time_stamp"
    )
    table = KeyedTable(
        spark, f"{out_dir}/table",
        "request_id long, sentiment string, tweet string, probability double, request_time_stamp timestamp",
        "request_id",
    )
    _run(
        records.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id, "request_time_stamp")),
        f"{out_dir}/_checkpoints/table",
    )
    return table.read()


def hourly_request_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: int = 2,
    lateness: str = "3 hours",
) -> DataFrame:
    """Hourly request counts and positive share by send time.

    A watermark of ``lateness`` behind the latest send time keeps each
    hour's running counts in state long enough to count late requests;
    updated hours are merged into a table keyed by the hour.
    """
    out_dir = out_dir or new_output_dir(spark, "hourly")
    model = fixed_weight_model(spark, data_dir, version)
    stream = request_stream(spark, table_path(data_dir, "score_requests"))
    hourly = (
        predictions(stream, model)
        .withWatermark("sent_at", lateness)
        .groupBy(F.window("sent_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("sentiment") == "Positive!").alias("positive"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "requests",
            "positive",
            (F.col("positive") / F.col("requests")).alias("positive_share"),
        )
    )
    table = KeyedTable(
        spark, f"{out_dir}/table",
        "window_start timestamp, requests long, positive long, positive_share double",
        "window_start", buckets=8,
    )
    _run(
        hourly.writeStream.outputMode("update").foreachBatch(table.merge),
        f"{out_dir}/_checkpoints/hourly",
    )
    return table.read()


# --- batch reports -----------------------------------------------------------------

# Rejected requests in SQL, for checking the job.
REQUEST_QUARANTINE_SQL = """
SELECT request_id, sent_at, body, reason FROM (
  SELECT request_id, sent_at, body,
    CASE
      WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
      WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'OBJECT' THEN 'not_json'
      WHEN NOT json_exists(CASE WHEN json_valid(body) THEN body END, '$.tweet') THEN 'missing_tweet'
      WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.tweet') = 'NULL' THEN 'null_tweet'
      WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.tweet') <> 'VARCHAR' THEN 'not_string'
    END AS reason
  FROM score_requests
) WHERE reason IS NOT NULL
"""


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be scored, with the reason; repeats stay."""
    return R.rejected_requests(read_table(spark, data_dir, "score_requests"))


# Late requests in SQL: arrival order is the table's row order, which a
# plain scan keeps.
LATE_REQUEST_REPORT_SQL = """
WITH arrived AS (
  SELECT request_id, sent_at, row_number() OVER () AS arrival FROM score_requests
)
SELECT request_id, sent_at, lag_seconds FROM (
  SELECT request_id, sent_at,
    coalesce((epoch_us(max(sent_at) OVER (ORDER BY arrival
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(sent_at)) / 1e6, 0)
      AS lag_seconds
  FROM arrived
) WHERE lag_seconds > 600
"""

_CHUNK_ROWS = 1 << 16


def _lateness(ordered: DataFrame, carried_micros: int | None = None) -> DataFrame:
    """Lag of each row behind the latest send time of the rows before it.

    ``ordered`` has ``request_id``, ``sent_at``, ``_file`` and ``_row``
    (arrival order is file, then row).  The running maximum is a two-level
    scan: rows are cut into chunks of consecutive arrivals, each chunk's
    maximum is prefixed over the (few) chunks, and the running maximum
    inside a chunk is a window over that chunk alone.  ``carried_micros``
    is the latest send time of earlier arrivals outside ``ordered``.
    """
    files = ordered.select("_file").distinct()
    file_rank = files.select("_file", F.dense_rank().over(Window.orderBy("_file")).alias("_f"))
    chunked = ordered.join(F.broadcast(file_rank), "_file").withColumn(
        "_chunk", F.col("_f") * F.lit(1 << 40) + F.floor(F.col("_row") / F.lit(_CHUNK_ROWS))
    )
    chunk_max = chunked.groupBy("_chunk").agg(F.max(F.unix_micros("sent_at")).alias("_cmax"))
    before = chunk_max.select(
        "_chunk",
        F.max("_cmax").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    inside = Window.partitionBy("_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    scanned = chunked.withColumn("_in", F.max(F.unix_micros("sent_at")).over(inside)).join(
        F.broadcast(before), "_chunk"
    )
    carried = F.lit(carried_micros) if carried_micros is not None else F.lit(None).cast("long")
    latest = F.greatest(F.col("_in"), F.col("_prev"), carried)
    lag = F.coalesce((latest - F.unix_micros("sent_at")).cast("double") / F.lit(1e6), F.lit(0.0))
    return scanned.select("request_id", "sent_at", lag.alias("lag_seconds"))


def _arrival(df: DataFrame) -> DataFrame:
    return df.select(
        "request_id", "sent_at",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def late_request_report(spark: SparkSession, data_dir: str, threshold: float = 600.0) -> DataFrame:
    """Requests sent well before the latest earlier arrival, over the table.

    Arrival order is the file order (file, then row).
    """
    rows = _arrival(read_table(spark, data_dir, "score_requests"))
    return _lateness(rows).where(F.col("lag_seconds") > threshold)


def late_requests_stream(
    spark: SparkSession, requests_path: str, out_dir: str, threshold: float = 600.0,
    max_files: int | None = None,
) -> None:
    """The lateness report as a stream, carrying the latest send time.

    Each micro-batch is scanned with the latest send time of all earlier
    batches, stored per batch id, so a replayed batch reads the same state
    and rewrites the same output.
    """
    # File and row come from the source; a micro-batch no longer has them.
    stream = _arrival(request_stream(spark, requests_path, max_files))

    def handle(batch: DataFrame, batch_id: int) -> None:
        state_dir = f"{out_dir}/state"
        previous = _latest_snapshot(state_dir, below=batch_id)
        carried = spark.read.parquet(previous).first()["latest"] if previous else None
        rows = batch.persist()
        late = _lateness(rows, carried).where(F.col("lag_seconds") > threshold)
        late.write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id:012d}")
        latest = rows.agg(F.max(F.unix_micros("sent_at")).alias("m")).first()["m"]
        values = [v for v in (carried, latest) if v is not None]
        spark.createDataFrame([(max(values) if values else None,)], "latest long").write.mode(
            "overwrite"
        ).parquet(f"{state_dir}/snapshot={batch_id:012d}")
        rows.unpersist()

    _run(stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/late")


def late_request_report_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 600.0
) -> DataFrame:
    """Late requests found by the stream over the request table."""
    out_dir = out_dir or new_output_dir(spark, "late")
    late_requests_stream(spark, table_path(data_dir, "score_requests"), out_dir, threshold)
    return spark.read.schema("request_id long, sent_at timestamp, lag_seconds double").parquet(
        f"{out_dir}/late"
    ).select("request_id", "sent_at", "lag_seconds")


def scoring_latency_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Percentiles of preprocessing and inference time per request from the log."""
    log = score_request_stream(spark, data_dir, out_dir)
    rows = []
    for col in ("preprocess_time", "model_inference_time"):
        rows.append(
            log.agg(
                F.lit(col).alias("measure"),
                F.count(col).alias("requests"),
                F.avg(col).alias("mean_seconds"),
                F.percentile_approx(col, 0.5, 10000).alias("p50_seconds"),
                F.percentile_approx(col, 0.99, 10000).alias("p99_seconds"),
                F.max(col).alias("max_seconds"),
            )
        )
    return rows[0].unionByName(rows[1])


def vocabulary_cap_loss(
    spark: SparkSession, data_dir: str, serving_cap: int = SERVING_CAP
) -> DataFrame:
    """Request tokens the full vocabulary knows but serving maps to unknown.

    Tokens of all accepted requests (repeats included) are counted first,
    combining on the map side, and only then joined to the vocabulary
    entries at or past the serving cap.
    """
    vocab = vocabulary(spark, data_dir, DEFAULT_CAP)
    accepted = spread_for_cpu(R.accepted_requests(read_table(spark, data_dir, "score_requests")))
    tokens = accepted.select(
        F.explode_outer(tokens_after_cleaning("tweet", stop_words(spark, data_dir))).alias("token")
    )
    counts = tokens.where(F.col("token").isNotNull()).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    tail = vocab.where(F.col("token_id") >= F.lit(serving_cap))
    return counts.join(bounded_broadcast(tail), "token").select("token", "token_id", "occurrences")


def vocabulary_drift(spark: SparkSession, data_dir: str, seed: int = 0, k: int = 50) -> DataFrame:
    """Tokens whose share of occurrences moved most from training to serving.

    Token counts of the train split and of all accepted requests are each
    combined map-side, joined on the token, and compared as shares of their
    totals; the ``k`` largest absolute changes (ties by token) are kept with
    a per-partition top ``k`` before the final merge.
    """
    words = stop_words(spark, data_dir)

    def counts(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(F.explode_outer(tokens_after_cleaning("tweet", words)).alias("token"))
            .where(F.col("token").isNotNull())
            .groupBy("token")
            .agg(F.count(F.lit(1)).alias(name))
        )

    train_rows = spread_for_cpu(split_rows(spark, data_dir, seed)).where(F.col("split") == "train")
    served_rows = spread_for_cpu(R.accepted_requests(read_table(spark, data_dir, "score_requests")))
    train = counts(train_rows, "train_occurrences")
    served = counts(served_rows, "served_occurrences")
    joined = train.join(served, "token", "full").fillna(0, ["train_occurrences", "served_occurrences"])
    totals = joined.agg(F.sum("train_occurrences").alias("t"), F.sum("served_occurrences").alias("s")).first()
    train_total, served_total = max(totals["t"] or 0, 1), max(totals["s"] or 0, 1)
    shares = joined.select(
        "token", "train_occurrences", "served_occurrences",
        (F.col("train_occurrences") / F.lit(train_total)).alias("train_share"),
        (F.col("served_occurrences") / F.lit(served_total)).alias("served_share"),
    ).withColumn("share_change", F.col("served_share") - F.col("train_share"))
    return shares.orderBy(F.abs("share_change").desc(), F.asc("token")).limit(k)
