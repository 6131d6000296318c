"""Resampling against a plain weighing loop; all texts are made up for the test."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from chirpflow.llm.resampling import bit_planes, resample, total_gain

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, Counter(crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def expected(docs, target, percent=25):
    counted = [(d, *features(t)) for d, t in docs]
    s, t = Counter(), Counter()
    for _, _, c in counted:
        s += c
    for text in target:
        t += features(text)[1]
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    out = []
    for doc_id, words, c in counted:
        n = sum(c.values())
        weight = sum(k * gain(b) for b, k in c.items()) // n if n else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, n, weight, score, len(words) >= 20])
    long_enough = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {id(r): i + 1 for i, r in enumerate(long_enough[: percent * len(long_enough) // 100])}
    return sorted([(*r[:4], ranks.get(id(r))) for r in out], key=str)


def test_draw_equals_plain_weighing(spark):
    rng = random.Random(12)
    vocabulary = ["Éclair", "the", "OF", "x1", "ñandú", "law", "a", "rain", "42", "sea", "-", "\n"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 60)))) for i in range(300)]
    docs += [(500, None), (501, ""), (502, "?!"), (503, "Sea " * 150_000), (504, docs[0][1]), (5, docs[5][1]), (None, "law rain " * 20)]
    target = ["the law of the sea", None, "", "Rain on the sea; rain on the éclair"]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, weight int, planes string").repartition(3)
    got = resample(frame, spark.createDataFrame([(t, 0) for t in target], "text string, n_words int"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted([tuple(r) for r in got.collect()], key=str) == expected(docs, target)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two " * 20)], "doc_id long, text string")
    texts = docs.select("text")
    assert resample(docs.limit(0), texts).count() == 0
    assert sorted(map(tuple, resample(docs, texts.limit(0)).collect())) == expected([(1, "one two " * 20)], [])


def test_planes_give_exact_sums():
    rng = np.random.default_rng(3)
    for top in (1, 2, 300, 1 << 33):
        counts, gains = rng.integers(0, top + 1, 10_000), rng.integers(-9000, 9000, 10_000)
        planes = bit_planes(counts, int(counts.max()).bit_length())
        assert total_gain(planes, bit_planes(gains, 15)) == int((counts * gains).sum())
