"""Jobs over the raw labelled corpus: cleaning, tokens, splits and reports.

Each job takes a Spark session and the folder holding the tables
(``tweet_corpus``, ``stop_lines``, ``vocab_lines``, ...) and returns a lazy
DataFrame; nothing is collected except small word lists and histograms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions import text as T
from chirpflow.operators.encode import (
    bounded_broadcast,
    encode_tokens,
    featurize,
    tokens_after_cleaning,
)
from chirpflow.operators.ranking import with_global_rank
from chirpflow.operators.split import split_dataset
from chirpflow.operators.vectors import last_vectors
from chirpflow.session import new_output_dir, read_table, spread_for_cpu
from chirpflow.sources.corpus import (
    read_split_csv,
    select_labelled,
    write_split_csv,
)
from chirpflow.sources.lines import (
    DEFAULT_CAP,
    PAD,
    SERVING_CAP,
    UNKNOWN,
    load_stop_words,
    load_vocabulary,
    special_ids,
    stop_word_list,
)

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_corpus")


def text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus for regex-heavy text work, spread over every core."""
    return spread_for_cpu(corpus(spark, data_dir))


_STOP_WORDS: dict = {}


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """The folder's stop words, read once per session."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _STOP_WORDS:
        _STOP_WORDS[key] = stop_word_list(load_stop_words(read_table(spark, data_dir, "stop_lines")))
    return _STOP_WORDS[key]


def vocabulary(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    return load_vocabulary(read_table(spark, data_dir, "vocab_lines"), cap)


def corpus_tokens(spark: SparkSession, data_dir: str, df: DataFrame | None = None) -> DataFrame:
    """Corpus rows with ``tokens``: the tokens of the cleaned tweet."""
    df = text_corpus(spark, data_dir) if df is None else spread_for_cpu(df)
    return df.withColumn("tokens", tokens_after_cleaning("tweet", stop_words(spark, data_dir)))


def split_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Labelled rows of the corpus with their seeded split."""
    return split_dataset(select_labelled(corpus(spark, data_dir)), seed=seed)


# --- text transforms --------------------------------------------------------


def clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    words = stop_words(spark, data_dir)
    return text_corpus(spark, data_dir).select(
        "twitterid", "tweet", T.clean(F.col("tweet"), words).alias("cleaned")
    )


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_corpus(spark, data_dir).select(
        "twitterid", "tweet", T.decode_entities("tweet").alias("decoded")
    )


def cap_symbol_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_corpus(spark, data_dir).select(
        "twitterid", "tweet", T.cap_symbol_runs("tweet").alias("capped")
    )


def shorten_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_corpus(spark, data_dir).select(
        "twitterid", "tweet", T.shorten_repeats("tweet").alias("shortened")
    )


def strip_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_corpus(spark, data_dir).select(
        "twitterid", "tweet", T.strip_handles("tweet").alias("stripped")
    )


def tokenize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_tokens(spark, data_dir).select("twitterid", "tokens")


def fold_token_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the raw tweet, lower-cased unless they hold an emoticon."""
    return text_corpus(spark, data_dir).select(
        "twitterid", T.tokenize("tweet", preserve_case=False).alias("folded")
    )


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its position in the tweet."""
    return (
        corpus_tokens(spark, data_dir)
        .select("twitterid", F.posexplode_outer("tokens").alias("pos", "token"))
        .where(F.col("pos").isNotNull())
    )


def encode_corpus_tokens(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    vocab = vocabulary(spark, data_dir, cap)
    _, unknown_id = special_ids(vocab)
    tokens = corpus_tokens(spark, data_dir).select("twitterid", "tokens")
    return encode_tokens(tokens, vocab, "tokens", "ids", unknown_id)


def featurize_tweets(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP, n: int = 100
) -> DataFrame:
    vocab = vocabulary(spark, data_dir, cap)
    rows = text_corpus(spark, data_dir).select("twitterid", "sentiment", "tweet")
    return featurize(rows, vocab, stop_words(spark, data_dir), "tweet", "features", n).select(
        "twitterid", "sentiment", "features"
    )


# --- token statistics ------------------------------------------------------
#
# Token lists are exploded with the ``_outer`` generators plus a null
# filter.  A plain explode lets the optimizer infer ``size(tokens) > 0``
# and push it under the projection, which would tokenize every tweet twice.


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token and the number of tweets holding it.

    Each row contributes its tokens and its distinct tokens in one
    explode, so one partially aggregated shuffle does both counts.
    """
    tokens = corpus_tokens(spark, data_dir)
    marked = F.concat(
        F.transform("tokens", lambda t: F.struct(t.alias("token"), F.lit(1).alias("o"), F.lit(0).alias("w"))),
        F.transform(
            F.array_distinct("tokens"),
            lambda t: F.struct(t.alias("token"), F.lit(0).alias("o"), F.lit(1).alias("w")),
        ),
    )
    return (
        tokens.select(F.inline_outer(marked))
        .where(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.sum("o").cast("long").alias("occurrences"), F.sum("w").cast("long").alias("tweets"))
    )


def tweet_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = corpus_tokens(spark, data_dir).where(F.col("tweet").isNotNull())
    return (
        tokens.groupBy(F.size("tokens").cast("long").alias("n_tokens"))
        .agg(F.count(F.lit(1)).alias("tweets"))
    )


def top_tokens_by_sentiment(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens among negative and among positive tweets.

    The rank filter lets Spark keep only a per-partition top ``k`` before
    the final ranking shuffle.
    """
    tokens = corpus_tokens(spark, data_dir).where(F.col("sentiment").isin(0, 4))
    counts = (
        tokens.select("sentiment", F.explode_outer("tokens").alias("token"))
        .where(F.col("token").isNotNull())
        .groupBy("sentiment", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    w = Window.partitionBy("sentiment").orderBy(F.desc("occurrences"), F.asc("token"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sentiment", "rank", "token", "occurrences")
    )


def emoticon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = corpus_tokens(spark, data_dir)
    occurrences = tokens.select("sentiment", F.explode_outer("tokens").alias("token")).where(
        F.col("token").isNotNull() & T.is_emoticon("token")
    )
    s = F.col("sentiment")
    return occurrences.groupBy("token").agg(
        F.count_if(s == 0).alias("negative"),
        F.count_if(s == 4).alias("positive"),
        F.count_if(s.isNull() | ~s.isin(0, 4)).alias("other"),
    )


def approx_distinct_tokens(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens."""
    tokens = corpus_tokens(spark, data_dir)
    return tokens.select(F.explode_outer("tokens").alias("token")).agg(
        F.approx_count_distinct("token", rsd).alias("distinct_tokens")
    )


def token_count_quantiles(
    spark: SparkSession,
    data_dir: str,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99, 1.0),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of tokens per tweet; the maximum is exact."""
    counts = corpus_tokens(spark, data_dir).where(F.col("tweet").isNotNull()).select(
        F.size("tokens").alias("n")
    )
    probs = list(probabilities)
    row = counts.agg(
        F.percentile_approx("n", probs, accuracy).alias("q"), F.max("n").alias("mx")
    )
    # The maximum is exact; the other probabilities use the sketch.
    exact = F.transform(
        F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q")),
        lambda e: F.struct(
            e["p"].alias("quantile"),
            F.when(e["p"] >= 1.0, F.col("mx")).otherwise(e["q"]).cast("long").alias("n_tokens"),
        ),
    )
    return row.select(F.inline(exact))


def approx_top_tokens(
    spark: SparkSession, data_dir: str, share: float = 0.004, tracked: int = 100_000
) -> DataFrame:
    """Tokens holding more than ``share`` of all occurrences, with estimated counts.

    One pass: a frequent-items sketch that tracks ``tracked`` tokens per task
    and the total come from the same aggregate.  At most ``1 / share`` tokens
    can qualify, so the sketch is asked for that many.
    """
    # The outer form keeps the optimizer from tokenizing once more to drop empty lists.
    tokens = corpus_tokens(spark, data_dir).select(F.explode_outer("tokens").alias("token"))
    row = tokens.where(F.col("token").isNotNull()).agg(
        F.expr(f"approx_top_k(token, {int(1 / share) + 1}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    return (
        row.select("total", F.inline("top"))
        .where(F.col("count") > F.col("total") * share)
        .select(F.col("item").alias("token"), F.col("count").alias("occurrences"))
    )


# --- corpus reports ---------------------------------------------------------


# The same report in SQL over the raw table, for checking the job.
REPEATED_TWEET_IDS_SQL = """
SELECT twitterid,
       count(*) AS rows,
       list_sort(list_distinct(list(sentiment))) AS labels,
       count(DISTINCT tweet) AS texts,
       len(list_distinct(list(sentiment))) > 1 AS conflicting
FROM tweet_corpus
GROUP BY twitterid
HAVING count(*) > 1
"""


def repeated_tweet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    df = corpus(spark, data_dir)
    return (
        df.groupBy("twitterid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_set("sentiment")).alias("labels"),
            F.count_distinct("tweet").alias("texts"),
        )
        .where(F.col("rows") > 1)
        .select(
            "twitterid", "rows", "labels", "texts", (F.size("labels") > 1).alias("conflicting")
        )
    )


# The same report in SQL over the raw table, for checking the job.
HANDLE_SENTIMENT_SQL = """
SELECT translate(handle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle_key,
       count(*) AS tweets,
       count(*) FILTER (WHERE sentiment = 4) AS positive,
       count(*) FILTER (WHERE sentiment = 0) AS negative,
       CASE WHEN count(*) FILTER (WHERE sentiment IN (0, 4)) > 0
            THEN count(*) FILTER (WHERE sentiment = 4)::DOUBLE
                 / count(*) FILTER (WHERE sentiment IN (0, 4)) END AS positive_share
FROM tweet_corpus
WHERE handle IS NOT NULL
GROUP BY 1
"""


def handle_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    df = corpus(spark, data_dir).where(F.col("handle").isNotNull())
    s = F.col("sentiment")
    counts = df.groupBy(F.translate("handle", _ASCII_UPPER, _ASCII_LOWER).alias("handle_key")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if(s == 4).alias("positive"),
        F.count_if(s == 0).alias("negative"),
    )
    polar = F.col("positive") + F.col("negative")
    return counts.withColumn(
        "positive_share", F.when(polar > 0, F.col("positive") / polar)
    )


_POST_TIME = (
    "^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d \d\d:\d\d:\d\d) PDT (\d{4})$"
)


def post_day(created: str) -> Column:
    """UTC date of a post time like ``Mon Apr 06 22:19:45 PDT 2009``; null for anything else."""
    local = F.concat_ws(" ", F.regexp_extract(created, _POST_TIME, 1), F.regexp_extract(created, _POST_TIME, 2), F.lit("-07:00"))
    seconds = F.unix_seconds(F.try_to_timestamp(local, F.lit("MMM dd HH:mm:ss yyyy XXX")))
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def topic_sentiment(tweets: DataFrame) -> DataFrame:
    """Tweets, labels and positive share of every hashtag on every day (UTC) it was used.

    Takes ``tweet, created_raw, sentiment``.  Hashtags are those of the
    tokenizer, without their marks and in lower case.  A row counts once for
    each of its topics; repeated rows count each.  Rows without a text or a
    valid post time are left out.
    """
    marked = tweets.where(F.contains("tweet", F.lit("#"))).select("sentiment", post_day("created_raw").alias("day"), "tweet")
    tags = F.filter(T.tokenize("tweet"), lambda t: t.startswith("#") & (F.length(t) > 1))
    topics = F.array_distinct(F.transform(tags, lambda t: T.lowercase(F.regexp_replace(t, "^#+", ""))))
    s = F.col("sentiment")
    counts = (
        marked.where(F.col("day").isNotNull())
        .select("sentiment", "day", F.explode_outer(topics).alias("topic"))
        .where(F.col("topic").isNotNull())
        .groupBy("topic", "day")
        .agg(F.count(F.lit(1)).alias("tweets"), F.count_if(s == 4).alias("positive"), F.count_if(s == 0).alias("negative"))
    )
    polar = F.col("positive") + F.col("negative")
    return counts.withColumn("positive_share", F.when(polar > 0, F.col("positive") / polar))


def topic_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinion on each hashtag over time."""
    return topic_sentiment(text_corpus(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    s = F.col("sentiment")
    counts = split_rows(spark, data_dir, seed).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s == 0).alias("negative"),
        F.count_if(s == 2).alias("neutral"),
        F.count_if(s == 4).alias("positive"),
        F.count_if(s.isNotNull() & ~s.isin(0, 2, 4)).alias("other"),
        F.count_if(s.isNull()).alias("missing"),
    )
    polar = F.col("positive") + F.col("negative")
    return counts.withColumn("positive_share", F.when(polar > 0, F.col("positive") / polar))


def unknown_token_rate(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Per split, tokens unknown to the full and to the serving vocabulary.

    One lookup against the full vocabulary answers both caps: a token is
    unknown when serving exactly when it is unknown or its id is at or past
    the serving cap.
    """
    vocab = vocabulary(spark, data_dir, DEFAULT_CAP)
    special_ids(vocab)
    rows = corpus_tokens(spark, data_dir, split_rows(spark, data_dir, seed))
    # explode_outer keeps a row for token-less tweets, so every split shows.
    tokens = rows.select("split", F.explode_outer("tokens").alias("token"))
    joined = tokens.join(bounded_broadcast(vocab), "token", "left")
    tid, tok = F.col("token_id"), F.col("token")
    out = joined.groupBy("split").agg(
        F.count(tok).alias("tokens"),
        F.count_if(tok.isNotNull() & tid.isNull()).alias("unknown_full"),
        F.count_if(tok.isNotNull() & (tid.isNull() | (tid >= SERVING_CAP))).alias("unknown_serving"),
    )
    t = F.col("tokens")
    return out.select(
        "split", "tokens", "unknown_full", "unknown_serving",
        F.when(t > 0, F.col("unknown_full") / t).alias("rate_full"),
        F.when(t > 0, F.col("unknown_serving") / t).alias("rate_serving"),
    )


def truncation_rate(spark: SparkSession, data_dir: str, seed: int = 0, n: int = 100) -> DataFrame:
    rows = corpus_tokens(spark, data_dir, split_rows(spark, data_dir, seed)).where(
        F.col("tweet").isNotNull()
    )
    size = F.size("tokens")
    counts = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if(size > n).alias("truncated"),
        F.count_if(size == 0).alias("all_padding"),
        F.sum(F.greatest(F.lit(n) - size, F.lit(0))).alias("_pads"),
    )
    return counts.select(
        "split", "tweets", "truncated", "all_padding",
        F.when(F.col("tweets") > 0, F.col("_pads") / (F.col("tweets") * F.lit(n))).alias("pad_share"),
    )


def build_vocabulary(
    spark: SparkSession, data_dir: str, seed: int = 0, max_size: int = DEFAULT_CAP
) -> DataFrame:
    """``<pad>`` 0, ``<unknown>`` 1, then train tokens by falling count.

    Ties are broken by token in code-point order.  Ids come from an exact
    global rank, so no single task sorts the whole token list.
    """
    rows = corpus_tokens(spark, data_dir, split_rows(spark, data_dir, seed)).where(
        F.col("split") == "train"
    )
    counts = (
        rows.select(F.explode_outer("tokens").alias("token"))
        .where(F.col("token").isNotNull() & ~F.col("token").isin(PAD, UNKNOWN))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = with_global_rank(counts, [F.desc("count"), F.asc("token")], "_rank")
    words = ranked.select(
        "token", (F.col("_rank") + 2).cast("int").alias("token_id"), "count"
    ).where(F.col("token_id") < max_size)
    specials = spark.createDataFrame(
        [(PAD, 0, 0), (UNKNOWN, 1, 0)], "token string, token_id int, count long"
    ).where(F.col("token_id") < max_size)
    return specials.unionByName(words)


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = vocabulary(spark, data_dir, DEFAULT_CAP)
    vectors = last_vectors(read_table(spark, data_dir, "vector_lines")).select(
        "token", F.lit(True).alias("_has")
    )
    marked = vocab.join(vectors, "token", "left").select(
        "token", F.coalesce("_has", F.lit(False)).alias("_has")
    )
    vocab_stats = marked.agg(
        F.count(F.lit(1)).alias("vocab_tokens"), F.count_if("_has").alias("with_vector")
    )
    tokens = corpus_tokens(spark, data_dir).select(F.explode_outer("tokens").alias("token"))
    occ = tokens.join(bounded_broadcast(marked), "token", "inner").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("_has").alias("covered")
    )
    return vocab_stats.withColumn("_one", F.lit(1)).join(occ.withColumn("_one", F.lit(1)), "_one").drop("_one")


# --- split and export -------------------------------------------------------


def split_corpus(spark: SparkSession, data_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Seeded exact split, written as one header CSV folder per split.

    Returns the rows as read back from the written files.
    """
    out_dir = out_dir or new_output_dir(spark, "splits")
    write_split_csv(split_rows(spark, data_dir, seed), out_dir)
    return read_split_csv(spark, out_dir)

