"""Cleaning, entity decoding and tokenizing on hand-made rows."""

import time

import pytest
from pyspark.sql import functions as F

from chirpflow.functions.patterns import TOKEN_ANYWHERE
from chirpflow.functions import text as T

# A small stand-in stop list: the empty string, some English stop words.
STOP = ["", "i", "my", "is", "a", "this", "don't", "not", "the", "do", "t", "s"]

# Sample tweet with a mention, an e-mail address, a link, an emoji and a hashtag.
RAW = ("@sam this (abc) sam@campus.edu is a random Tweet. don't run 12: "
       "https://www.example.com⚡️ #campus")


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("o")).first().o


@pytest.mark.parametrize("raw,expected", [
    ("I love my life", "love life"),
    ("not good", "good"),
    ("the, end", "the, end"),
    ("the\nend", "the\nend"),
    ("(@bob) hi", "(@bob) hi"),
    ("gr8 #win 2day", "gr win day"),
    ("wait...what", ""),
    ("#@bob hi", "hi"),
    ("a  b", "b"),
    ("", ""),
])
def test_clean_cases(spark, raw, expected):
    assert one(spark, lambda c: T.clean(c, STOP), raw) == expected


def test_clean_null(spark):
    assert one(spark, lambda c: T.clean(c, STOP), None) is None


def test_clean_sample_sentence(spark):
    # Empty pieces drop with the empty stop word, so "(abc)" and "random"
    # end up one space apart.
    out = one(spark, lambda c: T.clean(c, STOP), RAW)
    assert out == "(abc) random tweet. run : ⚡️ campus"


@pytest.mark.parametrize("raw,expected", [
    ("(abc) sam@'t run : ⚡️ campus",
     ["(", "abc", ")", "sam", "@", "'", "t", "run", ":", "⚡", "️", "campus"]),
    (":d <", [":d", "<"]),
    ("it&;s", ["it", "&", ";", "s"]),
    ("wow!!!!!!", ["wow", "!", "!", "!"]),
    ("#a #ab", ["#", "a", "#ab"]),
    ("call 555-123-4567", ["call", "555-123-4567"]),
    ("well-known 3/4 . . .", ["well-known", "3/4", ". . ."]),
    ("so good #happyface: :-) ;P <3 then < > -> <--",
     ["so", "good", "#happyface", ":", ":-)", ";P", "<3", "then", "<", ">", "->", "<--"]),
    ("see (http://x.test/a?b=1,2). (a.b.co.uk/)", ["see", "(", "http://x.test/a?b=1,2", ")", ".", "(", "a.b.co.uk/", ")"]),
    ("+1 (555) 123-4567 x", ["+1 (555) 123-4567", "x"]),
    ("me@shop.com.au, shop.com@x", ["me@shop.com.au", ",", "shop", ".", "com", "@x"]),
    ("see http://x.test/a(b)c, ok", ["see", "http://x.test/a(b)c", ",", "ok"]),
    ("mail a.b@c.example.org now", ["mail", "a.b@c.example.org", "now"]),
    ("visit foo.example today", ["visit", "foo.example", "today"]),
    ("<b>bold</b>", ["<b>", "bold", "</b>"]),
    ("@ann hi", ["@ann", "hi"]),
    ("", []),
])
def test_tokenize_cases(spark, raw, expected):
    assert one(spark, T.tokenize, raw) == expected


def test_tokenize_long_word_single_token(spark):
    word = "a" * 20000
    assert one(spark, T.tokenize, f"x {word} y") == ["x", word, "y"]


def test_clean_long_run_is_linear(spark):
    word = "b" * 20000
    assert one(spark, lambda c: T.clean(c, STOP), f"x.yz {word}.co q") == "q"


@pytest.mark.parametrize("raw,expected", [
    ("&pound;5", "£5"), ("&#128;", "€"), ("&x41;", "A"),
    ("&amp;lt;", "&lt;"), ("&apos;", ""), ("&xi;", ""), ("&#129;", ""),
    ("&#65279;x", "﻿x"), ("a & b", "a & b"), ("&#1114112;", ""),
])
def test_decode_entities(spark, raw, expected):
    assert one(spark, T.decode_entities, raw) == expected


def test_decode_entities_keep_and_illegal(spark):
    keep = lambda c: T.decode_entities(c, keep=["amp"], remove_illegal=False)
    assert one(spark, keep, "&amp; &xi; &lt;") == "&amp; &xi; <"


@pytest.mark.parametrize("raw,expected", [
    ("sooooo", "sooooo"), ("!!!!!!", "!!!"), ("éééé", "ééé"),
    ("    x", "   x"), ("!!!", "!!!"),
])
def test_cap_symbol_runs(spark, raw, expected):
    assert one(spark, T.cap_symbol_runs, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("sooooo", "sooo"), ("1111", "111"), ("aAAA", "aAAA"), ("\n\n\n\n", "\n\n\n\n"),
])
def test_shorten_repeats(spark, raw, expected):
    assert one(spark, T.shorten_repeats, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("@ann: a@b.io", " : a@b.io"),
    ("x@ann", "x@ann"),
    ("@" + "a" * 20 + "@", "@" + "a" * 20 + "@"),
    ("hi @bob_1 and @carol", "hi   and  "),
])
def test_strip_handles(spark, raw, expected):
    assert one(spark, T.strip_handles, raw) == expected


def test_fold_case(spark):
    df = spark.createDataFrame([(["GREAT", ":D", "HTTP://X.TEST/A"],)], "t array<string>")
    assert df.select(T.fold_case("t").alias("o")).first().o == ["great", ":D", "HTTP://X.TEST/A"]


def test_pad(spark):
    ids = [19, 1, 22, 1, 306, 50, 189, 901, 4, 1, 1, 1]
    df = spark.createDataFrame([(ids,)], "t array<int>")
    assert df.select(T.pad("t", 2).alias("o")).first().o == [19, 1]
    assert df.select(T.pad(F.slice("t", 1, 6), 10).alias("o")).first().o == ids[:6] + [0] * 4


@pytest.mark.parametrize("text,tokens", [
    ("ha-" * 13_000, 2), ("a." * 20_000, 40_000), ("http://a" + "(b)" * 13_000, 1),
    ("http://" + "!?" * 20_000, 40_003), ("<a" * 20_000, 40_000),
])
def test_long_repeats_take_little_time(spark, text, tokens):
    """Texts made up to nest calls or rescan their rest at every token."""
    found = F.size(T.tokenize("tweet"))
    start = time.monotonic()
    assert spark.createDataFrame([(text,)], "tweet string").select(found).first()[0] == tokens
    assert time.monotonic() - start < 15


@pytest.mark.parametrize("text,expected", [
    ("a" * 70 + "_" + "a.b." * 30 + "com/x y", None),
    ("x" * 80 + "@mail.org", ["x" * 80 + "@mail.org"]),
    ("é" + "b" * 80 + ".com", ["é" + "b" * 80, ".", "com"]),
    ("a-" * 40 + "!b." + "c." * 40 + "com", None),
    ("<b>x <3 <- <:) a<b >", ["<b>", "x", "<3", "<-", "<:)", "a", "<", "b", ">"]),
    ("<a<b> <a b>", ["<a<b>", "<", "a", "b", ">"]),
])
def test_long_runs_and_tags_hide_no_token(spark, text, expected):
    if expected is None:
        expected = re_tokens(spark, text)
    assert one(spark, T.tokenize, text) == expected


def re_tokens(spark, text):
    """The token classes tried at every position, however long that takes."""
    return one(spark, lambda c: F.regexp_extract_all(c, F.lit(TOKEN_ANYWHERE), 0), text)
