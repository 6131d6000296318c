"""Personal data finder; all names, numbers and addresses are made up for the test."""

import hashlib
import random
import re

import pytest

from chirpflow.llm.pii import (
    KINDS,
    find_spans,
    fit,
    learn,
    masked,
    passes_luhn,
    pattern_spans,
    personal_data,
    personal_data_report,
    training_examples,
)

CONTEXT = [f"some words {i} before the value %s and after it" .replace(str(i), "xyz"[i % 3]) for i in range(40)]
VALUES = ["jo.doe%d@mail%d.example.com", "10.2%d.3.%d", "+1 (2%d7) 555-01%d1", "4111111111111111"]


def expected(text):
    """Every rule as one plain pattern."""
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


@pytest.fixture(scope="module")
def weights():
    return fit(training_examples([c % (v.replace("%d", str(i % 10))) for i, c in enumerate(CONTEXT) for v in VALUES]))


def test_patterns_equal_plain_rules():
    rng = random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choices(["1", "23", "255", "4111111111111111", ".", "@", "a", "b-", "+", "+1", " ", "(", ")", "-", "é", "x.com"], k=rng.randrange(30)))
        assert pattern_spans(text) == expected(text)


def test_model_adds_disguised_data_and_leaves_numbers_alone(weights):
    def found(text):
        certain, added = find_spans(text, weights)
        return [(KINDS[k], text[a:b]) for k, a, b in certain + added]

    assert found("please call (212) 555-0142 today") == [("phone", "(212) 555-0142")]
    assert [k for k, _ in found("mail to jane.roe (at) shop.example please")] == ["email"]
    for text in ["on 2023-11-05 at 10:20", "version 2.0 of 300 pages", "it is (at) home 3 times", "no numbers here", ""]:
        assert found(text) == []
    text = "a@b.co " + "1" * 30_000 + " " + "12 " * 5_000
    assert ("email", "a@b.co") in found(text)


def test_long_disguised_addresses_are_found_whole(weights):
    long_host = " (dot) ".join(["department", "of", "applied", "computing", "university", "example", "org"] * 3)
    for address in [
        "first.last (at) mail (dot) example (dot) org",
        "anna (at) cs (dot) uni (dot) ac (dot) uk",
        "anna (dot) maria (dot) van (dot) der (dot) berg (at) " + long_host,
    ]:
        for text in (address, f"please write to {address} today", f"in 2023 we met. Ask {address}, or call"):
            certain, added = find_spans(text, weights)
            assert [(KINDS[k], text[a:b]) for k, a, b in certain + added] == [("email", address)]


def test_rare_kinds_are_learned_from(spark):
    plain = [f"page {i} of the book has {i % 7} lines" for i in range(3000)]
    rare = [c % v.replace("%d", str(i)) for i, c in enumerate(CONTEXT[:9]) for v in VALUES]
    docs = spark.createDataFrame([(t,) for t in plain + rare + [plain[0]] * 2000], "text string").repartition(4)
    model = learn(docs, max_documents=100)
    for kind, text in [("email", "ann.lee (at) shop (dot) example"), ("ip", "10[.]20[.]30[.]40"), ("phone", "(212) 555-0142"), ("card", "4111.1111.1111.1111")]:
        _, added = find_spans(f"the value {text} here", model)
        assert [(KINDS[k], a, b) for k, a, b in added] == [(kind, 10, 10 + len(text))]


def test_columns_and_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "mail é a.b@c.de now"), (3, "mail é a.b@c.de now"), (None, "+1 (212) 555-0142")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(1)
    model = learn(docs)
    got = docs.select("doc_id", personal_data(model).alias("found"), masked(model).alias("text")).collect()
    assert [len(r.found.certain) for r in got] == [len(expected(t or "")) for _, t in docs.collect()]
    assert sorted(str(r.text) for r in got) == ["", "<PHONE>", "None", "mail é <EMAIL> now", "mail é <EMAIL> now"]
    assert docs.limit(0).select(personal_data(learn(docs.limit(0)))).count() == 0


def test_report_counts_each_kind(spark, tmp_path):
    mail, ip, card, phone = "a%d@b.example", "10.0.0.%d", "4111 1111 1111 1111", "+1 212 555 014%d"
    texts = [None, "", "nothing here", f"{mail % 1} and {mail % 2} from {ip % 7}", f"{card}; {phone % 1}, {phone % 2}, {phone % 3}"]
    texts += [" or ".join([mail % 5, *[ip % i for i in range(k)], *[card] * (k % 3)]) for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        spans = sorted(expected(text or ""))
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
        row = got[doc_id]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[0] == k for s in spans) for k in range(4)]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(row.spans.split(","))
