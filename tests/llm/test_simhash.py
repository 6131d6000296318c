"""SimHash groups against a comparison of all pairs; texts are made up for the test."""

import random

import numpy as np
import xxhash

from chirpflow.llm.components import components
from chirpflow.llm.simhash import anchors, linked_fingerprints, near_duplicates, one_per_group, simhash


def slow_simhash(text, size=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = lower.encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, bits=4):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_simhash_equals_bit_votes():
    for text in ["", " \n", "one", "One TWO three", "a b c d", "É b\x0bc d e   f " * 7]:
        assert simhash(text.encode()) == slow_simhash(text)


def test_fingerprints_within_the_threshold_share_an_anchor():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        row, number = anchors(np.array([a, b], dtype=np.uint64))
        assert set(number[row == 0]) & set(number[row == 1])


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for base in list(prints)[:20]:
        for _ in range(60):
            prints.add(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))}))
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = linked_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    assert links.where("bit_count(a ^ b) > 4").count() == 0
    found = {r.node: r.root for r in components(links).collect()}
    sizes = lambda labels: sorted(map(sorted, _classes(labels)))
    assert sizes({p: found.get(p, p) for p, in signed}) == sizes(
        {int(np.uint64(p).view(np.int64)): q for p, q in groups(prints).items()}
    )


def _classes(labels):
    out = {}
    for node, name in labels.items():
        out.setdefault(name, set()).add(node)
    return out.values()


def test_documents_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (4, None), (7, ""), (8, "other words here"), (8, "other words here"), (None, text)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, root int")
    got = sorted(((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect()))
    assert got == [(0, 3), (3, 3), (4, 4), (5, 3), (7, 4), (8, 8), (8, 8), (9, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    copied, lone, third = (" ".join(f"{w}{i}" for i in range(400)) for w in "abc")
    rows = [(1, copied), (2, copied + " end"), (2, lone), (None, third), (None, third + " end"), (None, copied), (3, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(r.doc_id, r.text.removesuffix(" end")) for r in one_per_group(docs).collect()]
    assert sorted(got, key=str) == [(1, copied), (2, lone), (None, third)]


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    assert {r.root for r in components(chain).collect()} == {0}
