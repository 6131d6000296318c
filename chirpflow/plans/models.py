"""Saved models: versioned storage, comparison, explanation and batch scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators.encode import bounded_broadcast, featurize
from chirpflow.operators.metrics import log_loss_and_accuracy
from chirpflow.operators.ranking import with_total_before
from chirpflow.operators.scoring import label_of, score_records, score_with_vectors
from chirpflow.plans.corpus import stop_words, text_corpus, vocabulary
from chirpflow.plans.features import DIM, valid_feature_records, vectors_by_id
from chirpflow.session import new_output_dir, path_exists, read_table, shared_dir
from chirpflow.sources.lines import SERVING_CAP, special_ids
from chirpflow.sources.weights import WEIGHT_SCHEMA, arrays_to_weights, load_weights


def save_weights(weights: DataFrame, model_dir: str) -> None:
    """Write each ``(model, version)`` to its own folder in one job.

    Fails before writing when any of those version folders exists, so a
    saved version is never overwritten.
    """
    spark = weights.sparkSession
    versions = weights.select("model", "version").distinct().collect()
    for v in versions:
        folder = f"{model_dir}/model={v.model}/version={v.version}"
        if path_exists(spark, folder):
            raise FileExistsError(f"model {v.model} version {v.version} is already saved")
    weights.dropDuplicates(["model", "version", "tensor", "row_idx"]).write.partitionBy(
        "model", "version"
    ).mode("append").parquet(model_dir)


def load_saved_weights(spark: SparkSession, model_dir: str) -> DataFrame:
    """Every saved version's weight rows, as written."""
    return spark.read.schema(WEIGHT_SCHEMA).parquet(model_dir).select(
        "model", "version", "tensor", "row_idx", "vals"
    )


def save_and_reload_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    model_dir = model_dir or new_output_dir(spark, "saved-models")
    save_weights(read_table(spark, data_dir, "model_weights"), model_dir)
    return load_saved_weights(spark, model_dir)


def score_tweets_batch(
    spark: SparkSession, data_dir: str, version: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Score every corpus row with the saved CNN, as served, into a table.

    Features use the first 10,000 vocabulary lines, as when serving.  The
    scored rows are written as Parquet and returned as read back.
    """
    out_dir = out_dir or new_output_dir(spark, "scored-tweets")
    vocab = vocabulary(spark, data_dir, SERVING_CAP)
    rows = text_corpus(spark, data_dir).select("twitterid", "tweet")
    feats = featurize(rows, vocab, stop_words(spark, data_dir), "tweet", "features", 100)
    weights = load_weights(read_table(spark, data_dir, "model_weights"), "cnn", version)
    scored = score_with_vectors(feats, "cnn", weights, vectors_by_id(spark, data_dir, DIM), DIM)
    scored.select(
        "twitterid", "tweet", "probability", label_of("probability").alias("sentiment")
    ).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def version_scores(
    spark: SparkSession, data_dir: str, records: DataFrame, weights: DataFrame, version: int,
    out_col: str = "probability",
) -> DataFrame:
    """Records with the probability that one saved CNN version gives them.

    A version saved with tuned word vectors uses those, others the vector file.
    """
    params = load_weights(weights, "cnn", version)
    if "embedding" in params:
        return score_records(records, "cnn", params, out_col=out_col)
    vectors = vectors_by_id(spark, data_dir, DIM)
    return score_with_vectors(records, "cnn", params, vectors, DIM, out_col=out_col)


def saved_versions(weights: DataFrame) -> list[int]:
    """The versions of the CNN in a weight table, in order."""
    return sorted(r.version for r in weights.where("model = 'cnn'").select("version").distinct().collect())


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved version, the threshold that labels dev records best.

    Candidates are the probabilities of dev records.  Moving the threshold up
    past a record gains it if it is negative and loses it if it is positive, so
    the best one has the highest running sum of those changes below it.  A NaN
    probability counts as negative at any threshold.
    """
    weights = read_table(spark, data_dir, "model_weights")
    records = valid_feature_records(spark, data_dir).where(
        "sentiment in (0, 4) and split in ('dev', 'eval')"
    ).select("split", "features", F.col("sentiment").eqNullSafe(4).alias("positive"))
    shared_dir(spark)
    rows = []
    for version in saved_versions(weights):
        scored = version_scores(spark, data_dir, records, weights, version)
        scored = scored.select("split", "positive", F.col("probability").alias("p")).checkpoint()
        changes = (
            scored.where((F.col("split") == "dev") & ~F.isnan("p"))
            .groupBy("p")
            .agg(F.sum(F.when(F.col("positive"), -1).otherwise(1)).alias("change"))
        )
        best = with_total_before(changes, ["p"], "change", "gained").agg(F.max_by("p", "gained")).first()[0]

        def accuracy(split, threshold):
            called = F.coalesce(~F.isnan("p") & (F.col("p") >= F.lit(threshold).cast("double")), F.lit(False))
            return F.avg(F.when(F.col("split") == split, (called == F.col("positive")).cast("double")))

        rows.append(
            scored.agg(
                F.lit(version).cast("int").alias("version"),
                F.lit(best).cast("double").alias("threshold"),
                accuracy("dev", best).alias("dev_accuracy"),
                accuracy("eval", best).alias("eval_accuracy"),
                accuracy("eval", 0.5).alias("eval_accuracy_half"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def explain_predictions(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """How each word of an eval record moved its probability.

    Every distinct id of a record but ``<pad>`` gives one row, with the
    probability after all its occurrences are replaced by ``<unknown>``.
    """
    pad_id, unknown_id = special_ids(vocabulary(spark, data_dir))
    weights = read_table(spark, data_dir, "model_weights")
    records = valid_feature_records(spark, data_dir).where(F.col("shard").startswith("eval/"))
    scored = version_scores(
        spark, data_dir, records.select("shard", "line_no", "label", "features"), weights, version
    )
    words = scored.withColumn("token_id", F.explode(F.array_distinct("features"))).where(
        F.col("token_id") != pad_id
    )
    without = F.transform(
        "features", lambda x: F.when(x == F.col("token_id"), F.lit(unknown_id)).otherwise(x)
    )
    rescored = version_scores(
        spark, data_dir, words.withColumn("features", without), weights, version, "probability_without"
    )
    tokens = vectors_by_id(spark, data_dir, DIM).select("token_id", "token")
    return rescored.join(bounded_broadcast(tokens), "token_id", "left").select(
        "shard", "line_no", "token_id", "token", "label",
        # A NaN that passes through the second scoring comes back as null.
        F.coalesce("probability", F.lit(float("nan"))).alias("probability"),
        "probability_without",
    )


def served_version(spark: SparkSession, model_dir: str) -> int:
    """The version that was last marked to be served."""
    return spark.read.parquet(f"{model_dir}/served").agg(F.max_by("version", "promoted_at")).first()[0]


def promote_version(
    spark: SparkSession, data_dir: str, params: dict, model_dir: str
) -> DataFrame:
    """Save a fitted CNN as the next version and serve the best of all.

    ``model_dir`` keeps all versions and a record of promotions; a new one
    starts with the versions of ``model_weights``.  All versions score the same
    eval records, and the highest accuracy wins, ties going to the oldest.
    """
    folder = f"{model_dir}/versions"
    if not path_exists(spark, folder):
        save_weights(read_table(spark, data_dir, "model_weights").where("model = 'cnn'"), folder)
    new = max(saved_versions(load_saved_weights(spark, folder)), default=0) + 1
    save_weights(arrays_to_weights(spark, params, "cnn", new), folder)
    weights = load_saved_weights(spark, folder)
    records = valid_feature_records(spark, data_dir).where(F.col("shard").startswith("eval/"))
    results = []
    for version in saved_versions(weights):
        scored = version_scores(spark, data_dir, records.select("features", "label"), weights, version)
        row = log_loss_and_accuracy(scored).first()
        results.append((version, row["rows"], row["eval_accuracy"]))
    best = max(results, key=lambda r: (-1.0 if r[2] is None else r[2], -r[0]))[0]
    promotion = spark.range(1).select(
        F.lit(best).cast("int").alias("version"), F.current_timestamp().alias("promoted_at")
    )
    promotion.write.mode("append").parquet(f"{model_dir}/served")
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in results],
        "version int, eval_rows long, eval_accuracy double, served boolean",
    )
