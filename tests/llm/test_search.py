"""Ranked search against a plain scoring loop; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

from chirpflow.llm.search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, results):
    bags = [(d, Counter(terms(t))) for d, t in docs]
    n = sum(1 for _, bag in bags if bag)
    total = sum(sum(bag.values()) for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, item in wanted.items():
        scored = []
        for doc_id, bag in bags:
            score = 0
            for term in item & bag.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                m = 100 - 50 + (50 * sum(bag.values()) * n) // total
                score += weight * ((1000000000 * bag[term]) // (1000 * bag[term] + 20 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scored, key=lambda s: s[:3])[:results], 1):
            out.append((item_id, rank, doc_id, -score))
    return sorted(out, key=str)


def rows(frame):
    return sorted([tuple(r) for r in frame.collect()], key=str)


def test_ranking_equals_plain_scoring(spark):
    rng = random.Random(11)
    vocabulary = ["Über", "the", "THE", "of", "x1", "naïve", "law", "a", "rain", "42", "sea", "ß"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 9)))) for i in range(400)]
    docs += [(1000 - i, "the law of rain") for i in range(300)]
    docs += [(7, None), (8, ""), (9, "..."), (10, "the law"), (10, "the law"), (None, "sea rain"), (11, "law " * 200_000)]
    items = [(1, "The LAW, of the sea"), (2, "naïve ß"), (3, "unheard-of words"), (4, None), (5, "!"), (1, "rain"), (2, "naïve ß"), (None, "x1")]
    frame = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, score int, bag string").repartition(5)
    bench = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    for results, block_terms in ((50, 1 << 20), (3, 3)):
        got = search(frame, bench, results, block_terms)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert rows(got) == expected(docs, items, results)


def test_empty_tables_and_text_ids(spark):
    docs = spark.createDataFrame([("b", "one two"), ("a", "one two")], "doc_id string, text string")
    items = spark.createDataFrame([("i", "two three")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in search(docs, items).orderBy("rank").collect()] == [(1, "a"), (2, "b")]
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
