"""Batches merged into a keyed table; all rows are made up for the test."""

import pytest

from chirpflow.streaming.keyed_table import KeyedTable

SCHEMA = "id long, text string, at int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, "id", buckets=8)


def contents(table):
    return sorted((tuple(r) for r in table.read().collect()), key=str)


def test_only_touched_buckets_are_rewritten(spark, table):
    assert contents(table) == []
    rows = [(i, f"first {i}", 0) for i in range(40)] + [(None, "no key", 0)]
    table.merge(spark.createDataFrame(rows, SCHEMA), 0)
    before = table.places()
    table.merge(spark.createDataFrame([(7, "older", 1), (7, "newest", 3), (7, "old", 2)], SCHEMA), 1, "at")
    after = table.places()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert contents(table) == sorted([r for r in rows if r[0] != 7] + [(7, "newest", 3)], key=str)
    table.merge(spark.createDataFrame([(None, "still no key", None)], SCHEMA), 2, "at")
    assert [r for r in contents(table) if r[0] is None] == [(None, "still no key", None)]


def test_a_repeated_batch_changes_nothing(spark, table):
    table.merge(spark.createDataFrame([(1, "a", 0)], SCHEMA), 0)
    table.merge(spark.createDataFrame([(1, "b", 0), (2, "c", 0)], SCHEMA), 1)
    places = table.places()
    table.merge(spark.createDataFrame([(1, "b", 0), (2, "c", 0)], SCHEMA), 1)
    table.merge(spark.createDataFrame([(1, "a", 0)], SCHEMA), 0)
    assert table.places() == places
    table.merge(spark.createDataFrame([], SCHEMA), 2)
    assert contents(table) == [(1, "b", 0), (2, "c", 0)]


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, table):
    table.merge(spark.createDataFrame([(1, "a", 0)], SCHEMA), 0)
    broken = spark.createDataFrame([(1, "b", 0)], SCHEMA).selectExpr("id", "raise_error('stopped') as text", "at")
    with pytest.raises(Exception):
        table.merge(broken, 1)
    assert contents(table) == [(1, "a", 0)]
    table.merge(spark.createDataFrame([(1, "b", 0)], SCHEMA), 1)
    assert contents(table) == [(1, "b", 0)]
