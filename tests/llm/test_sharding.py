"""Shards against a search over the full list of groups; rows are made up for the test."""

import random

from chirpflow.llm.sharding import assign_shards, shard_starts, write_shards


def best_capacity(sizes, shards):
    def needed(capacity):
        count, room = 1, capacity
        for s in sizes:
            if s > room:
                count, room = count + 1, capacity
            room -= s
        return count

    capacity = max(sizes)
    while needed(capacity) > shards:
        capacity += 1
    return capacity


def test_cuts_are_optimal_with_a_coarse_histogram(spark):
    rng = random.Random(3)
    for hot in (0, 4000):
        rows = [(rng.getrandbits(64) - 2**63, rng.randrange(1, 90)) for _ in range(400)]
        rows[17] = (rows[17][0], max(hot, rows[17][1]))
        starts = shard_starts(spark.createDataFrame(rows, "key long, size long"), 7, histogram_rows=8)
        loads = {}
        for key, size in rows:
            shard = sum(key >= s for s in starts)
            loads[shard] = loads.get(shard, 0) + size
        assert len(starts) < 7
        assert max(loads.values()) == best_capacity([s for _, s in sorted(rows)], 7)


def test_one_group_with_a_third_of_all_bytes(spark):
    rng = random.Random(8)
    rows = [(rng.getrandbits(64) - 2**63, rng.randrange(1, 200)) for _ in range(50_000)]
    heavy = sum(size for _, size in rows) // 2
    rows[31] = (rows[31][0], heavy)
    groups = spark.createDataFrame(rows, "key long, size long").repartition(4).cache()
    for histogram_rows in (1 << 16, 1 << 9):
        starts = shard_starts(groups, 16, histogram_rows)
        loads = [0] * 16
        for key, size in rows:
            loads[sum(key >= s for s in starts)] += size
        assert max(loads) == heavy


def test_every_row_has_a_place(spark, tmp_path):
    rows = [(i, f"text {i % 40}", "x") for i in range(200)] + [(7, None, "x"), (7, None, "x"), (None, "", "x"), (1, "long " * 9000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    placed = assign_shards(docs, 5).collect()
    assert len(placed) == len(rows)
    shards = {}
    for r in placed:
        shards.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values()) and max(shards) < 5
    by_text = {}
    for r in placed:
        by_text.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    assert {r["size"] for r in placed if r.text_crc32 == 0} == {1}
    assert assign_shards(docs.limit(0)).count() == 0
    write_shards(docs, str(tmp_path / "shards"), 5)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
