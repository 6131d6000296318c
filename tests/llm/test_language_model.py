"""Backoff automaton against counts made with plain dictionaries; texts are made up for the test."""

import itertools
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chirpflow.llm.language_model import FAILURE_COUNTS, held_out_scores, score_documents

DOCS = [
    (1, "The cat sat on the mat"),
    (2, "the cat sat"),
    (3, None),
    (4, ""),
    (5, "a dog \x0b sat ON the Éclair mat"),
    (6, "the cat sat on the dog"),
    (6, "the cat sat on the dog"),
    (None, "the unknown words"),
    (8, "mat " * 5000),
]


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return lower.encode().split() + [None]


@pytest.mark.parametrize("block_bytes, fan_out", [(1, 256), (1, 3), (1 << 20, 256)])
def test_scores_equal_dictionary_model(spark, block_bytes, fan_out):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, learns string")
    got = score_documents(docs, F.col("doc_id") < 8, block_bytes, fan_out).collect()
    train = [tokens(t) for d, t in DOCS if d is not None and d < 8]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(t, t[1:]))
    triples = Counter(p for t in train for p in zip(t, t[1:], t[2:]))
    n, v = sum(words.values()), len(words)
    root = lambda w: (words[w] + 1) / (n + v + 1)
    assert len(got) == len(DOCS)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text in DOCS:
        t, r = tokens(text), by_id[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in words for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10(root(w)) for w in t))

    def log_sum(t, k1, k2, own):
        """log10 probability of tokens; ``own`` is 1 to leave each occurrence out of the counts."""
        total = 0
        for i, w in enumerate(t):
            p = (words[w] + 1 - own) / (n + v + 1 - own)
            if i > 0 and t[i - 1] in words:
                p = (pairs[t[i - 1], w] - own + k1 * p) / (words[t[i - 1]] - own + k1)
            if i > 1 and (t[i - 2], t[i - 1]) in pairs:
                p = (triples[t[i - 2], t[i - 1], w] - own + k2 * p) / (pairs[t[i - 2], t[i - 1]] - own + k2)
            total += math.log10(p)
        return total

    candidates = itertools.product(FAILURE_COUNTS, FAILURE_COUNTS)
    k1, k2 = max(candidates, key=lambda k: sum(log_sum(t, *k, own=1) for t in train))
    for doc_id, text in DOCS:
        assert by_id[doc_id].score == pytest.approx(log_sum(tokens(text), k1, k2, own=0))


def test_nothing_to_learn_and_empty_table(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    rows = score_documents(docs, F.lit(False)).collect()
    assert {r.n_known for r in rows} == {0} and all(r.score == 0 for r in rows)
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_unseen_documents_gain_from_word_order(spark, data_root):
    r = held_out_scores(spark, os.path.join(data_root, "sf0.01")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert r[0] > r[1]
