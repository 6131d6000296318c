"""Scores and pooled features of a saved model, against the written-out formula."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpflow.operators.scoring import embedding_matrix, score_with_vectors
from chirpflow.plans import features
from chirpflow.session import read_table
from chirpflow.sources.weights import load_weights


@pytest.fixture(scope="module")
def model(spark, small_dir):
    weights = load_weights(read_table(spark, small_dir, "model_weights"), "cnn", 2)
    return weights, embedding_matrix(features.vectors_by_id(spark, small_dir), features.DIM)


def windows(ids, weights, vectors):
    """Activations of every pair of neighbouring ids, one window at a time."""
    rows = [vectors[i].astype(float) if 0 <= i < len(vectors) else np.zeros(vectors.shape[1]) for i in ids]
    pairs = [np.concatenate([a, b]) for a, b in zip(rows, rows[1:])]
    return np.array([np.maximum(p @ weights["conv_kernel"] + weights["conv_bias"][0], 0) for p in pairs])


def test_pooled_features_follow_the_formula(spark, small_dir, model):
    records = features.valid_feature_records(spark, small_dir).orderBy("shard", "line_no").limit(20).collect()
    found = {(r.shard, r.line_no): r.pooled for r in features.document_pooling(spark, small_dir).collect()}
    for r in records:
        expected = windows(r.features, *model).max(axis=0)
        np.testing.assert_allclose(found[r.shard, r.line_no], expected, rtol=1e-5, atol=1e-6)


def test_pooled_features_hold_no_nulls(spark, small_dir):
    for job in (features.document_pooling, features.pair_pooling):
        assert job(spark, small_dir).where(F.exists("pooled", lambda v: v.isNull())).count() == 0


def test_joined_vectors_give_the_same_features(spark, small_dir):
    both = [features.conv_features(spark, small_dir, "document", broadcast_limit=b) for b in (1 << 30, 0)]
    a, b = [{(r.shard, r.line_no): r.pooled for r in df.collect()} for df in both]
    assert a.keys() == b.keys()
    for key in a:
        np.testing.assert_allclose(a[key], b[key], rtol=1e-6, atol=1e-9)


def test_joined_vectors_give_the_same_scores(spark, small_dir, model):
    records = features.valid_feature_records(spark, small_dir).select("shard", "line_no", "features")
    records = records.union(records.limit(3))  # repeated rows keep one score each
    table = features.vectors_by_id(spark, small_dir)
    scored = [
        score_with_vectors(records, "cnn", model[0], table, features.DIM, broadcast_limit=b)
        .select("shard", "line_no", F.round("probability", 6)).collect() for b in (1 << 30, 0)
    ]
    assert sorted(map(str, scored[0])) == sorted(map(str, scored[1]))
