"""Jobs against their SQL statements, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from chirpflow.plans import corpus, features, streams

CASES = [
    ("handle_sentiment", corpus.handle_sentiment, corpus.HANDLE_SENTIMENT_SQL),
    ("repeated_tweet_ids", corpus.repeated_tweet_ids, corpus.REPEATED_TWEET_IDS_SQL),
    ("load_vocabulary", features.load_vocabulary_job, features.LOAD_VOCABULARY_SQL),
    ("load_stop_words", features.load_stop_words_job, features.LOAD_STOP_WORDS_SQL),
    ("request_quarantine", streams.request_quarantine, streams.REQUEST_QUARANTINE_SQL),
    ("load_word_vectors", features.load_word_vectors_job, features.LOAD_WORD_VECTORS_SQL),
    ("index_word_vectors", features.index_word_vectors_job, features.INDEX_WORD_VECTORS_SQL),
    ("vector_stats", features.vector_stats_job, features.VECTOR_STATS_SQL),
    ("split_stats", features.split_stats, features.SPLIT_STATS_SQL),
    ("check_feature_lengths", features.check_feature_lengths, features.CHECK_FEATURE_LENGTHS_SQL),
    ("late_request_report", streams.late_request_report, streams.LATE_REQUEST_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("tweet_corpus", "vocab_lines", "stop_lines", "score_requests", "vector_lines",
                  "feature_lines"):
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
        )
    expected = con.execute(sql)
    columns = [d[0] for d in expected.description]
    expected = expected.fetchall()
    actual = job(spark, data_dir).select(*columns).collect()
    assert _rows(actual) == _rows(expected)
