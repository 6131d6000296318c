"""Saved model versions: thresholds, explanations, promotion and serving."""

import numpy as np
import pytest

from chirpflow.operators.ranking import with_total_before
from chirpflow.operators.scoring import embedding_matrix
from chirpflow.plans import features, models
from chirpflow.session import read_table
from chirpflow.sources.weights import load_weights
from chirpflow.training import networks as N


@pytest.fixture(scope="module")
def saved_cnn(spark, small_dir):
    params = load_weights(read_table(spark, small_dir, "model_weights"), "cnn", 2)
    params["embedding"] = embedding_matrix(features.vectors_by_id(spark, small_dir), features.DIM)
    return params


def test_totals_before_each_row(spark):
    values = [(i, (i * 7) % 5 - 2) for i in range(200)]
    df = spark.createDataFrame(values, "k int, v int").repartition(6)
    found = {r.k: r.before for r in with_total_before(df, ["k"], "v", "before").collect()}
    assert found == {k: sum(v for _, v in values[:k]) for k in range(200)}


def test_no_dev_probability_beats_the_chosen_threshold(spark, small_dir):
    labelled = features.valid_feature_records(spark, small_dir).where("sentiment in (0, 4)")
    for row in models.choose_threshold(spark, small_dir).collect():
        scores = features.cnn_scores(spark, small_dir, row.version)
        both = labelled.join(scores.drop("twitterid"), ["shard", "line_no"]).select("split", "sentiment", "probability")
        found = both.toPandas()
        accuracy = {}
        for split, part in found.groupby("split"):
            positive, p = part.sentiment.to_numpy() == 4, part.probability.to_numpy()
            accuracy[split] = lambda t, positive=positive, p=p: ((p >= t) == positive).mean()
        candidates = found[found.split == "dev"].probability.dropna()
        assert row.threshold in set(candidates)
        assert row.dev_accuracy == pytest.approx(max(accuracy["dev"](t) for t in candidates))
        assert row.eval_accuracy == pytest.approx(accuracy["eval"](row.threshold))
        assert row.eval_accuracy_half == pytest.approx(accuracy["eval"](0.5))


def test_explanation_scores_the_record_without_the_word(spark, small_dir, saved_cnn):
    records = {
        (r.shard, r.line_no): r.features
        for r in features.valid_feature_records(spark, small_dir).where("split = 'eval'").collect()
    }
    rows = models.explain_predictions(spark, small_dir).collect()
    assert {(r.shard, r.line_no, r.token_id) for r in rows} == {
        (*key, i) for key, ids in records.items() for i in ids if i != 0
    }
    assert len(rows) == len({(r.shard, r.line_no, r.token_id) for r in rows})
    for r in rows:
        ids = np.array(records[r.shard, r.line_no])
        expected = N.predict("cnn", saved_cnn, np.stack([ids, np.where(ids == r.token_id, 1, ids)]))
        np.testing.assert_allclose([r.probability, r.probability_without], expected, rtol=1e-5)


def test_promotion_serves_the_most_accurate_version(spark, small_dir, saved_cnn, tmp_path):
    folder = str(tmp_path / "versions")
    # A model that calls everything negative cannot beat an equal, older one.
    silent = {**saved_cnn, "out_kernel": saved_cnn["out_kernel"] * 0, "out_bias": np.full((1, 1), -9.0)}
    first = models.promote_version(spark, small_dir, silent, folder).collect()
    again = models.promote_version(spark, small_dir, silent, folder).collect()
    assert [r.version for r in first] == [1, 2, 3] and [r.version for r in again] == [1, 2, 3, 4]
    assert again[2].eval_accuracy == again[3].eval_accuracy and not again[3].served
    best = max(again, key=lambda r: (r.eval_accuracy, -r.version))
    assert [r.version for r in again if r.served] == [best.version] == [models.served_version(spark, folder)]
