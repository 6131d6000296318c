"""Benchmark hits against a word-by-word search; all texts are made up for the test."""

import random
import re

from chirpflow.llm.decontamination import benchmark_hits, without_benchmark

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(len(item), 10)
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(doc)):
            if size and tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def test_hits_equal_brute_force(spark):
    passage = "Eins zwei drei vier fünf sechs sieben acht neun zehn elf zwölf dreizehn"
    items = [(1, passage), (2, "the very same words " * 6), (3, "short Item"), (4, None), (5, "..."), (5, "x"), (1, passage)]
    docs = [
        (1, f"before {passage.upper().replace('Ü', 'ü').replace('Ö', 'ö')} after"),
        (2, "a " + " ".join(passage.split()[:9]) + " b"),
        (3, " ".join(passage.split()[3:])),
        (4, "the very same words " * 40),
        (5, "one short, item! and x"),
        (6, None),
        (7, ""),
        (None, passage),
        (1, f"before {passage} after"),
        (8, "long " * 300_000 + passage),
    ]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id int, text string, row int")
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = benchmark_hits(frame, bench).collect()
    key = lambda r: str(r)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=key) == sorted(
        [(d, *expected(t, items)) for d, t in docs], key=key
    )


def test_full_filter_and_empty_tables(spark):
    text = " ".join(f"w{i % 50}" for i in range(200))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert benchmark_hits(docs, bench, filter_bits=6).first().n_hit == 200
    assert benchmark_hits(docs, bench.limit(0)).first().n_hit == 0
    assert benchmark_hits(docs.limit(0), bench).count() == 0


def test_random_texts_of_few_words_equal_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("ab") for _ in range(n))
    items = [(i, text(rng.randint(0, 30))) for i in range(40)]
    docs = [(i, text(rng.randint(0, 60))) for i in range(150)]
    got = benchmark_hits(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    ).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == [(d, *expected(t, items)) for d, t in docs]


def test_clean_documents_stay_with_all_their_columns(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame(
        [(1, passage, "x", 0), (2, "clean", None, 1), (3, None, "y", 2)], "doc_id long, text string, text_key string, _found int"
    )
    bench = spark.createDataFrame([(1, passage, "z")], "item_id long, text string, text_key string")
    assert sorted(without_benchmark(docs, bench).collect()) == [(2, "clean", None, 1), (3, None, "y", 2)]
