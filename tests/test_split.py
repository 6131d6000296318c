"""Exact seeded splits and global ranks on rows the tests build."""

import pytest
from pyspark.sql import functions as F

from chirpflow.operators.ranking import with_global_rank


def _rows(n, hot_share=0.0):
    rows = []
    for i in range(n):
        tid = 7 if i < int(n * hot_share) else 1000 + i
        rows.append((i % 3 * 2 if i % 5 else None, tid, f"tweet {i % 97}" if i % 11 else None))
    return rows


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"))
    ranked = with_global_rank(df.repartition(7), ["k"], "r").orderBy("k").collect()
    assert [r.r for r in ranked] == list(range(5000))
