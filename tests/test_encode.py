"""Vocabulary loading, token encoding and featurizing."""

import pytest
from pyspark.sql import functions as F

from chirpflow.operators.encode import (
    bounded_broadcast,
    encode_list,
    encode_tokens,
    featurize,
    vocabulary_dictionary,
)
from chirpflow.sources.lines import load_stop_words, load_vocabulary, special_ids, stop_word_list

# A stand-in vocabulary of 1,000 lines with these tokens at these lines;
# every other line holds a unique filler word.
PLACED = {"<pad>": 0, "<unknown>": 1, ":": 4, "(": 19, ")": 22, "'": 50, "t": 189, "@": 306, "run": 901}
STOP = ["", "i", "my", "is", "a", "this", "don't", "not", "the", "do", "t", "s"]
# Made-up tweet shaped like real ones.
RAW = ("@sam this (abc) sam@campus.edu is a random Tweet. don't run 12: "
       "https://www.example.com⚡️ #campus")


@pytest.fixture(scope="module")
def vocab(spark):
    by_line = {v: k for k, v in PLACED.items()}
    lines = [(i, by_line.get(i, f"filler{i}")) for i in range(1000)]
    return load_vocabulary(spark.createDataFrame(lines, "line_no long, line string"))


def test_encode_sample_tokens(spark, vocab):
    tokens = ["(", "abc", ")", "sam", "@", "'", "t", "run", ":", "⚡", "️", "campus"]
    df = spark.createDataFrame([(1, tokens), (2, []), (3, None)], "k long, tokens array<string>")
    out = {r.k: r.ids for r in encode_tokens(df, vocab).collect()}
    assert out == {1: [19, 1, 22, 1, 306, 50, 189, 901, 4, 1, 1, 1], 2: [], 3: None}


def test_featurize_first_two_ids(spark, vocab):
    df = spark.createDataFrame([(RAW,), ("",), (None,), ("the is a",)], "tweet string")
    rows = featurize(df, vocab, STOP, n=2).collect()
    got = {r.tweet: r.features for r in rows}
    assert got[RAW] == [19, 1]
    assert got[""] == [0, 0] and got["the is a"] == [0, 0] and got[None] is None


def test_featurize_prefix_law(spark, vocab):
    df = spark.createDataFrame([(RAW,)], "tweet string")
    long = featurize(df, vocab, STOP, n=100).first().features
    short = featurize(df, vocab, STOP, n=2).first().features
    assert len(long) == 100 and long[:2] == short


def test_first_line_wins_and_trim(spark):
    lines = [(0, "<pad>"), (1, "<unknown>"), (5, "x"), (9, "x"), (3, " LOL\t"), (4, "lol")]
    vocab = load_vocabulary(spark.createDataFrame(lines, "line_no long, line string"))
    got = {r.token: r.token_id for r in vocab.collect()}
    assert got["x"] == 5 and got["LOL"] == 3 and got["lol"] == 4
    assert load_vocabulary(spark.createDataFrame(lines, "line_no long, line string"), cap=5).where(
        F.col("token") == "x").count() == 0


def test_missing_special_token_fails(spark):
    vocab = load_vocabulary(spark.createDataFrame([(0, "<pad>")], "line_no long, line string"))
    with pytest.raises(ValueError, match="<unknown>"):
        special_ids(vocab)


def test_dictionary_and_join_encoders_agree(spark, vocab):
    rows = [(i, ["(", "run", "zzz", "@", ")"][: i % 6]) for i in range(50)] + [(50, None), (51, [None, "t"])]
    df = spark.createDataFrame(rows, "k long, tokens array<string>").repartition(3)
    joined = {r.k: r.ids for r in encode_tokens(df, vocab, max_dictionary=0).collect()}
    looked_up = {r.k: r.ids for r in encode_tokens(df, vocab).collect()}
    lookup = vocabulary_dictionary(vocab)
    assert joined == looked_up == {k: encode_list(t, lookup, 1, None, None) for k, t in rows}


def test_encoding_needs_no_shuffle(spark, vocab):
    df = spark.range(5).selectExpr("id", "cast(id as string) as tweet")
    plan = featurize(df, vocab, STOP)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_broadcast_size_counts_array_items(spark):
    df = spark.range(100).select("id", F.array_repeat(F.lit(1.0), 200).alias("vector"))
    hint = lambda limit: "ResolvedHint" in bounded_broadcast(df, limit)._jdf.queryExecution().analyzed().toString()
    assert hint(200_000) and not hint(100_000)


def test_stop_words_keep_empty(spark):
    lines = spark.createDataFrame([(0, "the "), (1, "not"), (2, "not"), (3, "")], "line_no long, line string")
    assert stop_word_list(load_stop_words(lines)) == ["", "not", "the"]
    assert stop_word_list(load_stop_words(lines, keep_empty=False)) == ["not", "the"]
