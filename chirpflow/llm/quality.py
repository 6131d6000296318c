"""Rank documents by quality from pairwise preferences.

A good document is preferred over a poor one.  The Bradley-Terry model says
that a document with score a wins against one with score b with probability
1 / (1 + exp(b - a)); with scores linear in a document's features, fitting it
is logistic regression on the feature differences of the pairs.  A quantile
of the scores then becomes the threshold: as many documents fall below it as
there are poor ones among the labelled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.session import read_table, ship_package

#: Labelled documents that a fit uses at most, in the order of a hash of their ids.
MAX_LABELLED = 20_000
PAIRS_PER_POOR_DOCUMENT = 20
#: Score at the threshold; documents below it are rejected.
CUT = 0.3

_MARKS = np.frombuffer(string.punctuation.encode(), np.uint8)
_RANGES = [(65, 91), (97, 123), (48, 58), (128, 256)]


def features(text: bytes) -> np.ndarray:
    """Shares of kinds of characters, length, repetition and word length of a whole text."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n, n_words = max(len(text), 1), max(len(words), 1)
    return np.concatenate(
        [
            np.sqrt(counts[_MARKS] / n),
            [counts[a:b].sum() / n for a, b in _RANGES],
            [
                np.log1p(len(text)),
                np.log1p(len(words)),
                len(set(words)) / n_words,
                len(set(lines)) / len(lines),
                n / n_words if words else 0.0,
                sum(w.isupper() for w in words) / n_words,
            ],
        ]
    )


@dataclass
class PreferenceModel:
    """Weights of standardised features and the score at the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``CUT`` at the threshold."""
        return 1 / (1 + np.exp(np.clip(self.threshold - self.raw(x) - np.log(CUT / (1 - CUT)), -500, 500)))


def fit_preferences(x: np.ndarray, good: np.ndarray, seed: int = 0, ridge: float = 1e-3, steps: int = 25) -> PreferenceModel:
    """Fit the model on all poor documents, each against some good ones, by Newton's method."""
    model = PreferenceModel(x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3), np.zeros(x.shape[1]))
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(winners) or not len(losers):
        return model
    z = np.clip((x - model.mean) / model.scale, -8, 8)
    rng = np.random.default_rng(seed)
    lost = np.repeat(losers, PAIRS_PER_POOR_DOCUMENT)
    gaps = z[rng.choice(winners, len(lost))] - z[lost]
    w = model.weights
    for _ in range(steps):
        upset = 1 / (1 + np.exp(np.clip(gaps @ w, -500, 500)))
        gradient = gaps.T @ upset / len(gaps) - ridge * w
        curvature = (gaps * (upset * (1 - upset))[:, None]).T @ gaps / len(gaps) + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    model.weights = w
    model.threshold = float(np.quantile(model.raw(x), len(losers) / len(x)))
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> PreferenceModel:
    """Fit on labelled documents (``doc_id, text`` and ``doc_id, quality``).

    Labels that are neither 0 nor 1, and ids without a document, are left
    out.  With labels of only one kind every document scores the same, above
    the threshold.  At most ``max_labelled`` labels are used.
    """
    ship_package(documents.sparkSession)
    chosen = (
        labels.select("doc_id", "quality")
        .where("doc_id is not null and quality in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([features(t or b"").tolist() for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", described("text").alias("features"))
        .toPandas()
        .sort_values(["doc_id", "quality"], kind="stable")
    )
    if not len(rows):
        width = len(features(b""))
        return PreferenceModel(np.zeros(width), np.ones(width), np.zeros(width))
    return fit_preferences(np.stack(rows["features"]), rows["quality"].to_numpy() == 1)


def quality_score(model: PreferenceModel, text: str | Column = "text") -> Column:
    """Column with the quality score of a text; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [features(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(model.score(np.stack(found)) if found else np.zeros(0))

    return score(text)


def held_out_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; labels of one in five, by a checksum of the id, are kept from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, data_dir, "documents")
    model = learn_quality(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
