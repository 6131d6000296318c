"""Request parsing and restart-safe stream sinks."""

import datetime as dt
import os

import pytest

from chirpflow.plans import streams as S
from chirpflow.streaming import requests as R

# Made-up request bodies, some deliberately malformed.
BODIES = [
    ('{"tweet": "I love it :)"}', None),
    ('{"tweet": ""}', None),
    ('{"tweet": "hi", "client": "web"}', None),
    ('{"text": "wrong key"}', "missing_tweet"),
    ('{"tweet": null}', "null_tweet"),
    ('{"tweet": 42}', "not_string"),
    ('{"tweet": "cut off', "not_json"),
    ('["tweet"]', "not_json"),
]


def _requests(spark, start=0):
    t0 = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)
    rows = [(start + i, t0 + dt.timedelta(minutes=i), b) for i, (b, _) in enumerate(BODIES)]
    return spark.createDataFrame(rows, R.REQUEST_SCHEMA)


def test_reject_reasons(spark):
    got = {r.request_id: r.reason for r in R.rejected_requests(_requests(spark)).collect()}
    want = {i: reason for i, (_, reason) in enumerate(BODIES) if reason}
    assert got == want
    accepted = R.accepted_requests(_requests(spark)).collect()
    assert sorted(r.tweet for r in accepted) == ["", "I love it :)", "hi"]


def test_restart_writes_no_record_twice(spark, small_dir, tmp_path):
    inbox = str(tmp_path / "inbox")
    _requests(spark, 0).write.parquet(f"{inbox}/a")
    model = S.fixed_weight_model(spark, small_dir)
    out = str(tmp_path / "out")
    S.log_predictions(spark, f"{inbox}/*", model, out, max_files=1)
    first = S.read_log(spark, out).count()
    assert first == 3
    S.log_predictions(spark, f"{inbox}/*", model, out, max_files=1)
    assert S.read_log(spark, out).count() == 3
    _requests(spark, 100).write.parquet(f"{inbox}/b")
    S.log_predictions(spark, f"{inbox}/*", model, out, max_files=1)
    assert S.read_log(spark, out).count() == 6
    assert S.read_rejects(spark, out).count() == 10


def test_stream_results_equal_batch(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from chirpflow.session import read_table

    model = S.fixed_weight_model(spark, small_dir)
    batch = S.predictions(read_table(spark, small_dir, "score_requests"), model)
    hourly_batch = batch.groupBy(F.date_trunc("hour", "sent_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("sentiment") == "Positive!").alias("positive"),
    )
    hourly = S.hourly_request_sentiment(spark, small_dir, str(tmp_path / "hourly"))
    assert hourly.select("window_start", "requests", "positive").exceptAll(hourly_batch).count() == 0
    assert hourly_batch.exceptAll(hourly.select("window_start", "requests", "positive")).count() == 0

    table = S.upsert_prediction_table(spark, small_dir, str(tmp_path / "table"))
    ids = batch.select("request_id").distinct()
    assert table.count() == ids.count() == table.select("request_id").distinct().count()
    same = table.join(batch.dropDuplicates(["request_id"]), "request_id").where(
        (table.sentiment != batch.sentiment) | (table.tweet != batch.tweet)
    )
    assert same.count() == 0


def test_vocabulary_cap_loss_matches_a_direct_count(spark, small_dir):
    from collections import Counter

    from chirpflow.operators.encode import tokens_after_cleaning
    from chirpflow.plans.corpus import stop_words, vocabulary
    from chirpflow.session import read_table

    got = {(r.token, r.token_id): r.occurrences
           for r in S.vocabulary_cap_loss(spark, small_dir, serving_cap=100).collect()}
    vocab = {r.token: r.token_id for r in vocabulary(spark, small_dir).collect()}
    accepted = R.accepted_requests(read_table(spark, small_dir, "score_requests"))
    lists = accepted.select(tokens_after_cleaning("tweet", stop_words(spark, small_dir)).alias("t")).collect()
    counts = Counter(t for r in lists for t in (r.t or []))
    want = {(t, vocab[t]): n for t, n in counts.items() if vocab.get(t, -1) >= 100}
    assert got == want and want


def test_lateness_carries_across_micro_batches(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from chirpflow.session import read_table

    rows = read_table(spark, small_dir, "score_requests").select(
        "*", F.col("_metadata.row_index").alias("_i")
    )
    inbox = str(tmp_path / "inbox")
    n = rows.count()
    for k, name in enumerate("abc"):
        part = rows.where((F.col("_i") >= k * n // 3) & (F.col("_i") < (k + 1) * n // 3))
        part.orderBy("_i").drop("_i").coalesce(1).write.parquet(f"{inbox}/{name}")
    batch = S._lateness(S._arrival(spark.read.parquet(f"{inbox}/*"))).where("lag_seconds > 600")
    out = str(tmp_path / "late")
    S.late_requests_stream(spark, f"{inbox}/*", out, max_files=1)
    streamed = spark.read.parquet(f"{out}/late").select("request_id", "sent_at", "lag_seconds")
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_vocabulary_drift_matches_direct_shares(spark, small_dir):
    from collections import Counter

    from pyspark.sql import functions as F

    from chirpflow.operators.encode import tokens_after_cleaning
    from chirpflow.plans.corpus import split_rows, stop_words
    from chirpflow.session import read_table

    words = stop_words(spark, small_dir)
    train = split_rows(spark, small_dir).where(F.col("split") == "train")
    served = R.accepted_requests(read_table(spark, small_dir, "score_requests"))

    def counter(df):
        rows = df.select(tokens_after_cleaning("tweet", words).alias("t")).collect()
        return Counter(t for r in rows for t in (r.t or []))

    a, b = counter(train), counter(served)
    ta, tb = sum(a.values()), sum(b.values())
    change = {t: b[t] / tb - a[t] / ta for t in set(a) | set(b)}
    want = sorted(change, key=lambda t: (-abs(change[t]), t))[:10]
    got = S.vocabulary_drift(spark, small_dir, k=10).collect()
    assert [r.token for r in got] == want
    assert all(abs(r.share_change - change[r.token]) < 1e-12 for r in got)
