"""Classifier gradients, a small fit, and saved-model round trips."""

import dataclasses

import numpy as np
import pytest
from pyspark.sql import functions as F
from chirpflow.training import layers as L
from chirpflow.training import networks as N

WIDTHS = {"filters": 6, "hidden": 5, "dense": (7, 6, 5, 4), "deep": (3, 4, 5, 6), "deep_hidden": 7, "rnn": 3}


def _no_dropout(layers):
    for layer in layers:
        if hasattr(layer, "rate"):
            layer.rate = 0
        for side in ("fwd", "bwd"):
            if hasattr(layer, side):
                getattr(layer, side).dropout = 0
                getattr(layer, side).recurrent_dropout = 0


@pytest.mark.parametrize("padded", [False, True])
@pytest.mark.parametrize("kind", N.MODELS)
def test_gradients_match_finite_differences(kind, padded):
    rng = np.random.default_rng(0)
    length = 76 if kind == "deep_cnn" else 12
    table = rng.normal(size=(30, 4))
    ids = rng.integers(0, 32, size=(5, length))  # ids past the table read zeros
    if padded:
        for row, words in zip(ids, (0, 1, 4, length - 1, length)):
            row[words:] = 0
    y = np.array([0, 1, 1, 0, 0.5])
    params = {k: v.astype(np.float64) for k, v in N.init_params(kind, table, length, 1, WIDTHS).items()}
    layers = N.build(kind, WIDTHS)
    _no_dropout(layers)

    def loss():
        p = np.clip(N.forward(layers, params, ids, True, rng), 1e-12, 1 - 1e-12)
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())

    _, _, grads = N.loss_and_grads(layers, params, ids, y, rng)
    for name, value in params.items():
        g = grads[name]
        if isinstance(g, tuple):
            full = np.zeros_like(value)
            full[g[0]] = g[1]
            g = full
        for _ in range(3):
            idx = tuple(rng.integers(0, s) for s in value.shape)
            old = value[idx]
            value[idx] = old + 1e-5
            up = loss()
            value[idx] = old - 1e-5
            down = loss()
            value[idx] = old
            numeric = (up - down) / 2e-5
            assert abs(numeric - g[idx]) <= 1e-4 * (abs(numeric) + abs(g[idx])) + 1e-7, name


def test_shared_padding_is_computed_once():
    ids = np.zeros((50, 100), np.int64)
    ids[:, :3] = [5, 6, 7]
    embedding, conv, *_ = N.build("cnn", WIDTHS)
    params = N.init_params("cnn", np.ones((8, 4)), 100, 1, WIDTHS)
    windows = conv.forward(params, embedding.forward(params, ids, True, None), True, None)
    assert len(windows.rows) == 50 * 3 + 1
    assert windows.index().shape == (50, 99)


def test_fading_gradients_leave_no_denormal_numbers():
    rng = np.random.default_rng(0)
    layer, params = L.Recurrent("r", "gru", 3, False, False, 0, 0), {}
    layer.init(rng, params, (400, 2))
    x = rng.normal(size=(400, 5, 2)).astype(np.float32)
    layer.forward(params, x, True, rng)
    dx = np.abs(layer.backward(params, {}, np.full((5, 3), 1e-3, np.float32)))
    assert dx[-1].min() > 0
    assert not ((dx > 0) & (dx < np.finfo(np.float32).tiny)).any()


def _separable(spark, n, seed):
    # Made-up records: ids 2-9 mean negative, 10-17 positive, 0 pads.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        y = i % 2
        words = rng.integers(10, 18, size=6) if y else rng.integers(2, 10, size=6)
        feats = [int(w) for w in words] + [0] * 14
        rows.append(("train/x" if seed == 0 else "dev/x", i, feats, float(y)))
    return spark.createDataFrame(rows, "shard string, line_no long, features array<int>, label double")
