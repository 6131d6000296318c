"""Corpus reports and exports over a few tweets made up for the test."""

import pytest
from pyspark.sql import functions as F

from chirpflow.plans import corpus, export

TWEETS = [
    (0, 1, "rain rain :("),
    (0, 2, "Rain today"),
    (4, 3, "sun :) the"),
    (4, 4, "sun sun today"),
    (2, 5, "today :)"),
    (None, 6, "the"),
    (4, 7, None),
]
VOCABULARY = ["<pad>", "<unknown>", "rain", "sun", ":)"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def lines(name, values):
        rows = spark.createDataFrame(list(enumerate(values)), "line_no long, line string")
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    rows = spark.createDataFrame(TWEETS, "sentiment long, twitterid long, tweet string")
    rows.withColumn("handle", F.lit("someone")).write.parquet(f"{folder}/tweet_corpus.parquet")
    lines("vocab_lines", VOCABULARY)
    lines("stop_lines", ["the"])
    lines("vector_lines", [f"{w} {' '.join(['0.5'] * 25)}" for w in ("rain", "today")])
    return folder


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_token_rows_and_counts(spark, tables):
    assert rows(corpus.token_table(spark, tables).where("twitterid = 1"), "pos", "token") == [
        (0, "rain"), (1, "rain"), (2, ":(")
    ]
    assert rows(corpus.token_frequencies(spark, tables), "token", "occurrences", "tweets") == [
        (":(", 1, 1), (":)", 2, 2), ("rain", 3, 2), ("sun", 3, 2), ("today", 3, 3)
    ]
    assert rows(corpus.tweet_length_profile(spark, tables), "n_tokens", "tweets") == [(0, 1), (2, 3), (3, 2)]


def test_tokens_by_label(spark, tables):
    top = corpus.top_tokens_by_sentiment(spark, tables, k=2)
    assert rows(top, "sentiment", "rank", "token", "occurrences") == [
        (0, 1, "rain", 3), (0, 2, ":(", 1), (4, 1, "sun", 3), (4, 2, ":)", 1)
    ]
    assert rows(corpus.emoticon_sentiment(spark, tables), "token", "negative", "positive", "other") == [
        (":(", 1, 0, 0), (":)", 0, 1, 1)
    ]


def test_sketches_are_exact_on_few_tokens(spark, tables):
    assert corpus.approx_distinct_tokens(spark, tables).first()[0] == 5
    assert rows(corpus.approx_top_tokens(spark, tables, share=0.2), "token", "occurrences") == [
        ("rain", 3), ("sun", 3), ("today", 3)
    ]
    assert rows(corpus.token_count_quantiles(spark, tables, [0.5, 1.0]), "quantile", "n_tokens") == [(0.5, 2), (1.0, 3)]


def test_reports_per_split_add_up(spark, tables):
    balance = corpus.label_balance(spark, tables).agg(
        *[F.sum(c) for c in ("rows", "negative", "neutral", "positive", "missing")]
    )
    assert tuple(balance.first()) == (7, 2, 1, 3, 1)
    unknown = corpus.unknown_token_rate(spark, tables).agg(F.sum("tokens"), F.sum("unknown_full"))
    assert tuple(unknown.first()) == (12, 4)
    cut = corpus.truncation_rate(spark, tables, n=2).agg(F.sum("tweets"), F.sum("truncated"), F.sum("all_padding"))
    assert tuple(cut.first()) == (6, 2, 1)


def test_vocabulary_of_the_train_split(spark, tables):
    train = corpus.split_rows(spark, tables).where("split = 'train'").select("twitterid")
    counts = (
        corpus.token_table(spark, tables).join(train, "twitterid").groupBy("token").count().collect()
    )
    expected = sorted(counts, key=lambda r: (-r["count"], r.token))
    found = corpus.build_vocabulary(spark, tables).orderBy("token_id").collect()
    assert [(r.token, r.token_id) for r in found[:2]] == [("<pad>", 0), ("<unknown>", 1)]
    assert [(r.token, r.token_id, r["count"]) for r in found[2:]] == [
        (r.token, i + 2, r["count"]) for i, r in enumerate(expected)
    ]


def test_vector_coverage(spark, tables):
    row = corpus.vector_coverage(spark, tables).first()
    # rain has a vector; sun and :) are in the vocabulary without one.
    assert (row.vocab_tokens, row.with_vector, row.occurrences, row.covered) == (5, 1, 8, 3)


def test_catalog_tables_are_checked_before_writing(spark, tables, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tweets LOCATION '{tmp_path}/database'")
    texts = spark.createDataFrame([("4", "7", "sun"), ("x", "8", None)], "mood string, id string, words string")
    texts.write.saveAsTable("tweets.train")
    mapping = [("mood", "string", "sentiment", "bigint"), ("words", "string", "tweet", "string")]
    job = lambda names, columns, out: export.featurize_catalog_tables(
        spark, tables, "tweets", names, columns, f"{tmp_path}/{out}", n=2
    )
    assert rows(job(["train"], mapping, "good"), "split", "sentiment", "tweet", "features") == [
        ("train", 4, "sun", [3, 0]), ("train", None, None, None)
    ]
    for names, columns in ((["train", "dev"], mapping), (["train"], [*mapping, ("age", "int", "age", "int")])):
        with pytest.raises(ValueError):
            job(names, columns, "bad")
        assert not (tmp_path / "bad").exists()
    spark.sql("DROP DATABASE tweets CASCADE")
