"""Scoring requests: parsing, quarantine and prediction records.

A request body is a JSON object whose key ``tweet`` holds the text.  The
tweet is read into Spark's variant type, which keeps each value's JSON
type, so a missing key, a JSON null and a non-string value can be told
apart without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.whole_json import is_json_object
from chirpflow.operators.scoring import label_of

REQUEST_SCHEMA = "request_id long, sent_at timestamp, body string"


def _with_parsed(requests: DataFrame) -> DataFrame:
    """Add whether the body is a JSON object, and its tweet as a variant.

    A one-element inline keeps later filters above the parse, so each body
    is parsed once however many columns read it.
    """
    tweet = F.from_json("body", "tweet variant")["tweet"]
    parsed = F.struct(is_json_object("body").alias("_object"), tweet.alias("_tweet"))
    return requests.select("*", F.inline(F.array(parsed)))


def reject_reason() -> Column:
    """Why a parsed body cannot be scored, or null when it can.

    ``not_json`` (not a JSON object), ``missing_tweet``, ``null_tweet`` or
    ``not_string``; the first that applies wins.  An empty string is fine.
    """
    return (
        F.when(~F.col("_object"), F.lit("not_json"))
        .when(F.col("_tweet").isNull(), F.lit("missing_tweet"))
        .when(F.is_variant_null("_tweet"), F.lit("null_tweet"))
        .when(F.schema_of_variant("_tweet") != "STRING", F.lit("not_string"))
    )


def tweet_of() -> Column:
    """The string value of the parsed body's ``tweet`` key; of repeated keys, the last."""
    return F.variant_get("_tweet", "$", "string")


def with_reason(requests: DataFrame) -> DataFrame:
    return _with_parsed(requests).withColumn("reason", reject_reason())


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Scorable requests with their ``tweet``; repeats stay."""
    return (
        with_reason(requests)
        .where(F.col("reason").isNull())
        .withColumn("tweet", tweet_of())
        .drop("reason", "_object", "_tweet")
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    return with_reason(requests).where(F.col("reason").isNotNull()).select(
        "request_id", "sent_at", "body", "reason"
    )


def prediction_records(scored: DataFrame) -> DataFrame:
    """The logged record of each scored request."""
    return scored.select(
        "request_id",
        "sent_at",
        label_of("probability").alias("sentiment"),
        "tweet",
        "probability",
        "request_time_stamp",
        "preprocess_time",
        "model_inference_time",
    )
