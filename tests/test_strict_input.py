"""Readers refuse input that only begins well; all rows are made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from chirpflow.plans.features import load_vocabulary_job
from chirpflow.sources.features import parse_feature_lines
from chirpflow.sources.lines import load_word_vectors
from chirpflow.streaming.requests import accepted_requests, with_reason


def test_feature_line_is_one_object(spark):
    good = '{"sentiment": 4, "twitterid": 1, "tweet": "a", "features": [1]}'
    lines = [good, "\t" + good, good + " x", good + good, good + "," + good, "[1]", "", good[:-5], good + "] x", good + ']', good + ',"x"]']
    rows = spark.createDataFrame([("train/a", i, x) for i, x in enumerate(lines)], "shard string, line_no long, line string")
    assert sorted(r.line_no for r in parse_feature_lines(rows).where("ok").collect()) == [0, 1]


def test_request_body_is_one_object(spark):
    twice = '{"tweet":1,"tweet":"b"}'
    bodies = ['{"tweet":"a"}', '{"tweet":"a"} x', '{"tweet":"a"},{"tweet":"b"}', "[]", "", '{"tweet":null}', '{"tweet":1}', "{}"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    found = {r.request_id: r.reason for r in with_reason(rows).collect()}
    assert [found[i] for i in range(8)] == [None, *["not_json"] * 4, "null_tweet", "not_string", "missing_tweet"]
    odd = ['{"tweet":"a"}] x', '{"tweet":"a"}, "x"] ', '"{\\"tweet\\":\\"a\\"}"', "{'tweet':'a'}", '{"tweet":NaN}', '{"tweet":"a', None, '{"tweet":{"a":1,"a":2}}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate([*odd, twice, ' {"tweet":"b"}\n'])], "request_id long, body string")
    found = {r.request_id: r.reason for r in with_reason(rows).collect()}
    assert [found[i] for i in range(7)] == ["not_json"] * 7 and found[7] is not None
    assert [(r.request_id, r.tweet) for r in accepted_requests(rows).orderBy("request_id").collect()] == [(8, "b"), (9, "b")]


def test_signed_nan_is_a_value(spark):
    lines = spark.createDataFrame([(0, "word -nan +NaN 1")], "line_no long, line string")
    vector = load_word_vectors(lines, 3)[0].first().vector
    assert math.isnan(vector[0]) and math.isnan(vector[1]) and vector[2] == 1


def test_vocabulary_needs_its_special_tokens(spark, tmp_path):
    rows = spark.range(3).select(F.col("id").alias("line_no"), F.lit("word").alias("line"))
    rows.write.parquet(str(tmp_path / "vocab_lines.parquet"))
    with pytest.raises(ValueError):
        load_vocabulary_job(spark, str(tmp_path))
