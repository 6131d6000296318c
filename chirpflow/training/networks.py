"""The five sentiment classifiers as layer stacks over vocabulary ids.

All start from a trainable word-vector table, end in one sigmoid output
and are fitted with binary cross-entropy:

* ``cnn``: 100 filters of width 2, maximum over positions, 100 ReLU units
  (after Kim, 2014).
* ``dense``: flattened vectors, then 256 ReLU, 128 tanh, 64 ReLU and
  32 tanh units with dropout 0.5, 0.5, 0.5 and 0.2.
* ``deep_cnn``: four blocks of width-5 filters (128, 256, 512, 1024), each
  pooled over pairs, then 1024 ReLU units.
* ``bigru`` / ``bilstm``: two stacked bidirectional recurrent layers of 64
  units per direction with input and recurrent dropout 0.5.
"""

from __future__ import annotations

import numpy as np

from chirpflow.training import layers as L

MODELS = ("cnn", "dense", "deep_cnn", "bigru", "bilstm")
EPSILON = 1e-7


def build(kind: str, widths: dict | None = None) -> list[L.Layer]:
    """Layer stack of a model; ``widths`` overrides unit counts (for tests)."""
    w = {
        "filters": 100, "hidden": 100, "dense": (256, 128, 64, 32),
        "deep": (128, 256, 512, 1024), "deep_hidden": 1024, "rnn": 64,
        **(widths or {}),
    }
    if kind == "cnn":
        return [L.Embedding(), L.Conv1D("conv", w["filters"], 2), L.GlobalMaxPool(),
                L.Dense("dense", w["hidden"], "relu"), L.Dense("out", 1, "sigmoid")]
    if kind == "dense":
        acts = ("relu", "tanh", "relu", "tanh")
        rates = (0.5, 0.5, 0.5, 0.2)
        stack: list[L.Layer] = [L.Embedding(), L.Flatten()]
        for i, (units, act, rate) in enumerate(zip(w["dense"], acts, rates)):
            stack += [L.Dense(f"hidden{i}", units, act), L.Dropout(rate)]
        return stack + [L.Dense("out", 1, "sigmoid")]
    if kind == "deep_cnn":
        stack = [L.Embedding()]
        for i, filters in enumerate(w["deep"]):
            stack += [L.Conv1D(f"conv{i}", filters, 5), L.PairMaxPool()]
        return stack + [L.Flatten(), L.Dense("dense", w["deep_hidden"], "relu"),
                        L.Dense("out", 1, "sigmoid")]
    if kind in ("bigru", "bilstm"):
        cell = "gru" if kind == "bigru" else "lstm"
        return [L.Embedding(),
                L.Bidirectional("rnn0", cell, w["rnn"], True, 0.5, 0.5),
                L.Bidirectional("rnn1", cell, w["rnn"], False, 0.5, 0.5),
                L.Dense("out", 1, "sigmoid")]
    raise ValueError(f"unknown model {kind!r}; expected one of {MODELS}")


def init_params(
    kind: str, embedding: np.ndarray, length: int, seed: int = 0, widths: dict | None = None
) -> L.Params:
    """Initial parameters: the given vector table and Glorot weights."""
    rng = np.random.default_rng(seed)
    params: L.Params = {"embedding": np.asarray(embedding, np.float32).copy()}
    shape: tuple = (length, params["embedding"].shape[1])
    for layer in build(kind, widths)[1:]:
        shape = layer.init(rng, params, shape)
    return params


def forward(layers, params, ids, train=False, rng=None):
    x = ids
    for layer in layers:
        x = layer.forward(params, x, train, rng)
    return x[:, 0]


def predict(kind: str, params: L.Params, ids: np.ndarray, widths: dict | None = None,
            batch: int = 256) -> np.ndarray:
    """Positive-class probabilities with dropout off."""
    layers = build(kind, widths)
    out = [forward(layers, params, ids[i : i + batch]) for i in range(0, len(ids), batch)]
    return np.concatenate(out) if out else np.zeros(0)


def clipped_log_loss(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    q = np.clip(p, EPSILON, 1 - EPSILON)
    return -(y * np.log(q) + (1 - y) * np.log(1 - q))


def loss_and_grads(layers, params, ids, y, rng):
    """Mean cross-entropy of a batch and the gradients of every parameter."""
    p = forward(layers, params, ids, True, rng)
    loss = float(clipped_log_loss(p, y).mean())
    correct = float(((p >= 0.5).astype(np.float64) == y).sum())
    # d(mean BCE)/d(logit) = (p - y) / n for a sigmoid output.
    dout = ((p - y) / len(y)).astype(np.float32)[:, None]
    last = layers[-1]
    # Gradient enters the output layer before its sigmoid.
    grads: L.Params = {}
    last_act, last.activation = last.activation, None
    dx = last.backward(params, grads, dout)
    last.activation = last_act
    for layer in reversed(layers[:-1]):
        dx = layer.backward(params, grads, dx)
    return loss, correct, grads


class Adam:
    """Adam (Kingma and Ba, 2015); embedding rows update only when touched."""

    def __init__(self, params, lr=0.0005, beta1=0.9, beta2=0.999, eps=1e-7):
        self.lr, self.b1, self.b2, self.eps = lr, beta1, beta2, eps
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}
        self.t = 0

    def step(self, params, grads):
        self.t += 1
        scale = self.lr * np.sqrt(1 - self.b2**self.t) / (1 - self.b1**self.t)
        for name, g in grads.items():
            if isinstance(g, tuple):
                rows, g = g
                m, v = self.m[name][rows], self.v[name][rows]
                m = self.b1 * m + (1 - self.b1) * g
                v = self.b2 * v + (1 - self.b2) * g * g
                self.m[name][rows], self.v[name][rows] = m, v
                params[name][rows] -= (scale * m / (np.sqrt(v) + self.eps)).astype(np.float32)
            else:
                m = self.m[name] = self.b1 * self.m[name] + (1 - self.b1) * g
                v = self.v[name] = self.b2 * self.v[name] + (1 - self.b2) * g * g
                params[name] -= (scale * m / (np.sqrt(v) + self.eps)).astype(np.float32)
