"""Word vectors, batches, epochs and metrics."""

import math

from pyspark.sql import functions as F

from chirpflow.operators.batches import assign_batches, epoch_order, split_counts
from chirpflow.operators.metrics import error_summary, log_loss_and_accuracy
from chirpflow.operators.scoring import label_of
from chirpflow.operators.vectors import common_ids, embed_features, id_vectors, index_word_vectors, vector_stats
from chirpflow.sources.lines import load_word_vectors


def test_index_keeps_first_position_and_last_vector(spark):
    lines = spark.createDataFrame([(0, "a 1"), (1, "b 2"), (2, "a 3")], "line_no long, line string")
    got = {r.token: (r.token_id, list(r.vector)) for r in index_word_vectors(lines, dim=1).collect()}
    assert got == {"a": (0, [3.0]), "b": (1, [2.0])}


def test_vector_file_is_parsed_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    lines = spark.createDataFrame([(0, "a 1"), (1, "b 2"), (2, "a 3")], "line_no long, line string")
    words = spark.createDataFrame([(0, "b"), (1, "a "), (2, "c")], "line_no long, line string")
    got = id_vectors(words, lines.select("line_no", counted("line").alias("line")), dim=1)
    assert {(r.token_id, r.token, *r.vector) for r in got.collect()} == {(0, "b", 2.0), (1, "a", 3.0), (2, "c", 0.0)}
    assert read.value == 3


def test_vector_lines_rejected_with_reason(spark):
    lines = spark.createDataFrame(
        [(0, "the 1 2"), (1, "x 1"), (2, "y 1 zz"), (3, " z  nan   inf "), (4, "w 1.5f 2")],
        "line_no long, line string",
    )
    accepted, rejected = load_word_vectors(lines, dim=2)
    assert {r.line_no for r in accepted.collect()} == {0, 3}
    assert {r.line_no: r.reason for r in rejected.collect()} == {1: "wrong_width", 2: "bad_number", 4: "bad_number"}
    stats = vector_stats(lines, dim=2).first()
    assert (stats.lines, stats.accepted, stats.words, stats.width, stats.min_width, stats.max_width) == (5, 2, 2, 2, 1, 2)


def test_batches_drop_remainder_only_in_training(spark):
    records = spark.range(2500).select(
        F.lit("train/a.json").alias("shard"), F.col("id").alias("line_no"), F.lit("train").alias("split")
    )
    counts = split_counts(records, 1000).first()
    assert (counts.batches_reported, counts.full_batches) == (3, 2)
    assert assign_batches(records, 1000, True).count() == 2000
    kept = assign_batches(records, 1000, False)
    assert kept.count() == 2500 and kept.where("line_no = 2499").first().batch_id == 2


def test_epoch_order_is_a_fresh_permutation(spark):
    ids = spark.range(20).select(F.col("id").alias("batch_id"))
    sched = epoch_order(ids, epochs=3, seed=1).collect()
    by_epoch = {}
    for r in sched:
        by_epoch.setdefault(r.epoch, {})[r.step] = r.batch_id
    assert all(sorted(v.values()) == list(range(20)) and sorted(v) == list(range(20)) for v in by_epoch.values())
    assert by_epoch[1] != by_epoch[2]
    plain = epoch_order(ids, epochs=2, shuffle=False).collect()
    assert all(r.step == r.batch_id for r in plain)


def test_labels_and_metrics(spark):
    df = spark.createDataFrame([(0.5, 1.0), (0.4999, 0.0), (float("nan"), 0.0), (0.9, 0.5)], "p double, y double")
    labels = [r.s for r in df.select(label_of("p").alias("s")).collect()]
    assert labels == ["Positive!", "Negative!", "Negative!", "Positive!"]
    m = log_loss_and_accuracy(df.where(~F.isnan("p")), "p", "y").first()
    assert m.rows == 3 and math.isclose(m.eval_accuracy, 2 / 3)
    s = error_summary(df, "p", "y").first()
    assert (s.wrong, s.total) == (0, 4)


def test_padded_records_spread_over_tasks(spark):
    # Made-up records: 20 ids of 500, then padding.
    rows = [("s", i, [2 + (i * 20 + j) % 500 for j in range(20)] + [0] * 80) for i in range(400)]
    records = spark.createDataFrame(rows, "shard string, line_no long, features array<int>")
    vectors = spark.createDataFrame([(i, [float(i)] * 2) for i in range(490)], "token_id int, vector array<float>")
    whole = embed_features(records, vectors, 2)
    parted = embed_features(records, vectors, 2, limit_bytes=0)
    assert parted.count() == 40_000 and parted.exceptAll(whole).count() == 0
    positions = records.select("shard", "line_no", F.posexplode("features").alias("pos", "token_id"))
    assert common_ids(positions) == [0]
    shuffled = positions.where("token_id != 0").repartition(8, "token_id").groupBy(F.spark_partition_id()).count()
    sizes = sorted(r["count"] for r in shuffled.collect())
    assert sizes[-1] <= 2 * sizes[len(sizes) // 2]


def test_vector_lines_are_split_once(spark):
    lines = spark.createDataFrame([(0, "a 1 2")], "line_no long, line string")
    accepted, _ = load_word_vectors(lines, 2)
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(regexp_replace(line") == 1
