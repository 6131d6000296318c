"""Daily opinion on hashtags; all tweets are made up for the test."""

import os
from datetime import date

from pyspark.sql import functions as F

from chirpflow.plans.corpus import topic_sentiment, topic_sentiment_by_day

NOON = "Mon Apr 06 12:00:00 PDT 2009"
LATE = "Mon Apr 06 17:00:00 PDT 2009"


def test_topics_by_day(spark):
    rows = [
        (4, "love #Spark and #spark, ##SPARK!", NOON),
        (0, "no #spark", NOON),
        (0, "no #spark", NOON),
        (2, "#\u00c9t\u00e9 # #", NOON),
        (None, "next day in UTC #spark", LATE),
        (4, "a &#35;coded tag", NOON),
        (4, "no time #spark", None),
        (4, "no time #spark", "NaN"),
        (4, "no such day #spark", "Mon Apr 31 12:00:00 PDT 2009"),
        (4, None, NOON),
        (4, "", NOON),
    ]
    got = topic_sentiment(spark.createDataFrame(rows, "sentiment long, tweet string, created_raw string")).collect()
    day = date(2009, 4, 6)
    assert {tuple(r) for r in got} == {
        ("spark", day, 3, 1, 2, 1 / 3),
        ("\u00e9t\u00e9", day, 1, 0, 0, None),
        ("spark", date(2009, 4, 7), 1, 0, 0, None),
        ("coded", day, 1, 1, 0, 1.0),
    }


def test_whole_corpus(spark, data_root):
    got = topic_sentiment_by_day(spark, os.path.join(data_root, "sf0.001"))
    assert got.count() == got.select("topic", "day").distinct().count() > 0
    assert got.where((F.col("tweets") < F.col("positive") + F.col("negative")) | F.col("topic").startswith("#")).count() == 0
