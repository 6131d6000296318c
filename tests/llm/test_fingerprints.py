"""Syncmer fingerprints against a direct search; texts are made up for the test."""

import hashlib
import random

from chirpflow.llm.fingerprints import ANCHOR_CHARS, edit_resistance, fingerprint, likeness, syncmers


def prose(seed, n=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiounrstlé𝔘", k=rng.randrange(2, 9))) for _ in range(n))


def test_anchors_depend_on_their_own_characters_only():
    text = prose(1)
    at, hashes = syncmers(text)
    alone = {text[p : p + ANCHOR_CHARS]: h for p, h in zip(at.tolist(), hashes.tolist())}
    for p in range(len(text) - ANCHOR_CHARS + 1):
        piece = text[p : p + ANCHOR_CHARS]
        found = syncmers(piece)[1].tolist()
        assert found == ([alone[piece]] if piece in alone else [])


def test_likeness():
    text, other = prose(1), prose(2)
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(other)) == 0
    assert likeness(fingerprint(text), fingerprint("new start " + text)) > 0.9
    assert likeness({}, {}) == 1 and likeness({}, fingerprint("x")) == 0
    assert fingerprint("x") != fingerprint("y") and fingerprint("ab" * 500)


def test_a_short_passage_shared_by_long_texts_shows():
    passage = prose(3, 50)
    a, b = (fingerprint(f"{prose(i, 10_000)} {passage} {prose(i + 1, 10_000)}") for i in (10, 20))
    assert len(fingerprint(passage).keys() & a.keys() & b.keys()) >= 20
    assert 0 < likeness(a, b) < 0.01


def test_every_document_meets_its_successor(spark):
    rows = [(i * 7 % 101, prose(i, i % 30)) for i in range(101)] + [(200, None), (300, prose(500, 3000))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, run int")
    got = {r.doc_id: r for r in edit_resistance(docs).collect()}
    order = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (doc_id, text), (_, successor) in zip(order, order[1:] + order[:1]):
        text, successor, r = text or "", successor or "", got[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + successor[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert got[300].near_edited > 0.4


def test_odd_rows(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (5, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert edit_resistance(docs).count() == len(rows)
    assert edit_resistance(docs.limit(0)).count() == 0
    one = edit_resistance(docs.where("doc_id = 5")).first()
    assert one.near_next == 1
