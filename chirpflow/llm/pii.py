"""Find personal data with patterns and a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual form; those spans are certain.  A semi-Markov CRF adds
disguised and unusual forms.  It scores whole spans (how many digits, which
marks, what stands around them) and chooses boundaries and kinds of all spans
near each other together, around the certain ones.  Spans end where no
address or number goes on (a card has at most 19 digits, an address 64
characters before its at sign and 253 after it), so decoding takes time in
proportion to the text.

The model learns from the corpus itself: places where the patterns match, the
same places with the match disguised, and harmless numbers put there instead.
"""

from __future__ import annotations

import re
import string
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.storage import written
from chirpflow.session import read_table, ship_package

KINDS = ("email", "ip", "card", "phone")
MAX_DIGITS, MAX_NAME, MAX_HOST = 19, 64, 253
#: Distinct texts that training looks at: an equal share for each kind, and one for texts with other digits or at signs.
TRAINING_DOCUMENTS = 2_000
TRAINING_PLACES = 240
_CONTEXT = 40

Span = tuple[int, int, int]  # kind, start, end

_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_HINT = re.compile(r"[0-9@]|[(\[]\s?(?i:at|dot)\s?[)\]]")
#: At signs and dots however written, with the blanks around them: " (at) ", "[dot]", " . ".
_SIGN = r"\s?[(\[]\s?(?:(?i:at|dot)|[.@])\s?[)\]]\s?|\s(?:(?i:at|dot)|[.@])\s|\s?@\s?"
_TOKEN = re.compile(rf"{_SIGN}|[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)
_ADDRESS = re.compile(rf"(?:{_SIGN}|[\w.%+-])*")
_ADDRESS_END = re.compile(rf"(?:{_SIGN}|[\w.%+-])*\Z")
#: Characters that one label of an address takes at most, if it has one letter: "a (dot) ".
_LABEL = 8


def passes_luhn(digits: str) -> bool:
    """Check digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_octet(digits: str) -> bool:
    short = digits.lstrip("0") or "0"
    return len(short) < 4 and int(short) < 256


def pattern_spans(text: str) -> list[Span]:
    """Certain spans, by kind and then by start; each kind on its own."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


_FEATURES = 30


def _sign(token: str) -> str:
    """``@`` or ``.`` for an at sign or a dot however written; other tokens as they are, blanks as one."""
    bare = token.strip().strip("()[]").strip().lower() if len(token) > 1 else token
    if token[0].isalnum() or bare not in ("at", "dot", "@", "."):
        return " " if token.isspace() else token
    return "@" if bare in ("at", "@") else "."


def _describe(tokens: list[str], signs: list[str], i: int, j: int) -> list[float]:
    """Features of the span tokens[i:j]."""
    first, last, span = tokens[i], tokens[j - 1], signs[i:j]
    numbers = [t for t in span if "0" <= t[0] <= "9"]
    at, dots = "@" in span, span.count(".")
    n = sum(map(len, numbers))
    blanks = sum(t[0].isspace() or t[-1].isspace() for t in tokens[i:j])
    before, after = signs[i - 1] if i else " ", signs[j] if j < len(signs) else " "
    four = len(numbers) == 4 and all(len(x) < 4 and int(x) < 256 for x in numbers)
    other = not at and not (four and dots == 3)
    return [
        1.0,
        at,
        at and last.isalpha() and len(last) > 1,
        at and any(len(t) > 1 and s in "@." for t, s in zip(tokens[i:j], span)),
        not at and four and dots == 3,
        not at and four and dots != 3,
        other and n < 7,
        other and 7 <= n < 9,
        other and 9 <= n < 13,
        not at and n >= 13,
        not at and n >= 13 and passes_luhn("".join(numbers)),
        not at and len(numbers) == 1,
        not at and len(numbers) == 3,
        not at and [len(x) for x in numbers[-2:]] == [3, 4],
        not at and len(numbers) > 4,
        first == "+",
        first == "(",
        "(" in span and not at,
        "-" in span and not at,
        not at and any(t in ",:/=$%" for t in span),
        not at and blanks > 0,
        not at and blanks > 3,
        span.count("(") != span.count(")"),
        before[0].isalnum() or before in "@_",
        after[0].isalnum() or after in "@_",
        before in ".-/:" or before == "+",
        after in "-/:",
        before == " " and after == " ",
        0.0 if at else len(span) / 20,
        at and any(t != "@" and "@" in t for t in tokens[i:j]),
    ]


def _candidates(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All spans that may be personal data, with features.

    An address has one at sign, a dot after it and no blanks but those around
    signs, and it does not stop where its name or host goes on.  A number has
    no letters and at most four tokens between its digits.
    """
    signs = [_sign(t) for t in tokens]
    solid = [t[0].isalnum() for t in tokens] + [False, False]
    joint = [s in "._%+-" and not (t[0].isspace() and t.strip() == ".") for s, t in zip(signs, tokens)] + [False]
    marked = [s in "@." and ("@" in t or t.strip()[0] in "([") for s, t in zip(signs, tokens)]
    places = []
    for i, first in enumerate(tokens):
        if not (solid[i] or first in "+("):
            continue
        opens = solid[i] and not (i and (solid[i - 1] or i > 1 and joint[i - 1] and solid[i - 2]))
        number, address, at, dot, mark = True, opens, False, False, False
        digits = size = gap = 0
        for j in range(i, len(tokens)):
            sign = signs[j]
            if "0" <= sign[0] <= "9":
                digits, gap = digits + len(sign), 0
            else:
                gap += 1
                number = number and not solid[j] and sign != "@"
            number = number and digits <= MAX_DIGITS and gap <= 4
            size += len(sign)
            mark |= marked[j]
            if sign == "@":
                address, at, size = address and not at and size <= MAX_NAME + 1, True, 0
            elif not (solid[j] or sign in "._%+-") or size > (MAX_HOST if at else MAX_NAME):
                address = False
            dot |= at and sign == "."
            if not (number or address):
                break
            closes = not (solid[j + 1] or j + 1 < len(tokens) and joint[j + 1] and solid[j + 2])
            if solid[j] and (number and digits or address and dot and mark and closes):
                places.append((i, j + 1))
    rows = [_describe(tokens, signs, i, j) for i, j in places]
    return np.array(places, dtype=np.int64).reshape(-1, 2), np.array(rows, dtype=np.float64).reshape(-1, _FEATURES)


def fit(examples: list[tuple[list[str], list[Span]]], steps: int = 150, rate: float = 0.3, ridge: float = 1e-3) -> np.ndarray:
    """Weights (features by kinds) that make the examples' spans likeliest.

    An example is a list of tokens and its spans (kind, first token, end).
    The likelihood is normalised over all ways to cut the tokens into spans
    and single outside tokens, by one forward and one backward pass.
    """
    weights = np.zeros((_FEATURES, len(KINDS)))
    if not any(spans for _, spans in examples):
        weights[0] = -1e3
        return weights
    length = max(len(t) for t, _ in examples)
    owner, starts, ends, features, gold = [], [], [], [], np.zeros_like(weights)
    for number, (tokens, spans) in enumerate(examples):
        places, rows = _candidates(tokens)
        place = {(int(i), int(j)): k for k, (i, j) in enumerate(places)}
        for kind, i, j in spans:
            if (i, j) in place:
                gold[:, kind] += rows[place[i, j]]
        owner += [number] * len(places)
        starts.append(places[:, 0])
        ends.append(places[:, 1])
        features.append(rows)
    owner, starts, ends, features = np.array(owner), np.concatenate(starts), np.concatenate(ends), np.concatenate(features)
    by_end = [np.flatnonzero(ends == t) for t in range(length + 1)]
    by_start = [np.flatnonzero(starts == t) for t in range(length + 1)]
    speed = np.full_like(weights, 1e-6)
    for _ in range(steps):
        scores = features @ weights
        merged = np.logaddexp.reduce(scores, axis=1)
        forward = np.zeros((length + 1, len(examples)))
        for t in range(1, length + 1):
            forward[t] = forward[t - 1]
            k = by_end[t]
            np.logaddexp.at(forward[t], owner[k], forward[starts[k], owner[k]] + merged[k])
        backward = np.zeros((length + 1, len(examples)))
        for t in range(length - 1, -1, -1):
            backward[t] = backward[t + 1]
            k = by_start[t]
            np.logaddexp.at(backward[t], owner[k], backward[ends[k], owner[k]] + merged[k])
        chance = np.exp(scores + (forward[starts, owner] + backward[ends, owner] - forward[length, owner])[:, None])
        gradient = (gold - features.T @ chance) / len(examples) - ridge * weights
        speed += gradient**2
        weights += rate * gradient / np.sqrt(speed)
    return weights


def decode(tokens: list[str], weights: np.ndarray, taken: np.ndarray) -> list[Span]:
    """Likeliest spans (kind, first token, end) that leave the ``taken`` tokens alone.

    An outside token scores 0, so only spans with a positive score can be on
    the best path.
    """
    places, rows = _candidates(tokens)
    if not len(places):
        return []
    scores = rows @ weights
    kinds, best = scores.argmax(axis=1), scores.max(axis=1)
    busy = np.concatenate([[0], np.cumsum(taken)])
    open_spans: dict[int, list[int]] = {}
    for k in np.flatnonzero((best > 0) & (busy[places[:, 1]] == busy[places[:, 0]])):
        open_spans.setdefault(int(places[k, 1]), []).append(int(k))
    if not open_spans:
        return []
    total, choice = [0.0] * (len(tokens) + 1), [-1] * (len(tokens) + 1)
    for t in range(1, len(tokens) + 1):
        total[t] = total[t - 1]
        for k in open_spans.get(t, ()):
            if total[places[k, 0]] + best[k] > total[t]:
                total[t], choice[t] = total[places[k, 0]] + best[k], k
    found, t = [], len(tokens)
    while t:
        if choice[t] < 0:
            t -= 1
        else:
            found.append((int(kinds[choice[t]]), int(places[choice[t], 0]), t))
            t = int(places[choice[t], 0])
    return found[::-1]


def _places(text: str, certain: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at signs, with whole addresses; certain spans alone need no look."""
    inside = np.zeros(len(text) + 1, dtype=np.int32)
    for _, a, b in certain:
        inside[a] += 1
        inside[b] -= 1
    inside = np.cumsum(inside)
    start = end = reached = -1
    done = 0
    for m in _HINT.finditer(text):
        if inside[m.start()]:
            continue
        a, b = max(m.start() - _CONTEXT, 0), min(m.end() + _CONTEXT, len(text))
        if not m[0].isdigit() and m.start() >= reached:
            left = max(m.start() - MAX_NAME // 2 * _LABEL, 0)
            a = min(a, left + _ADDRESS_END.search(text[left : m.start()]).start())
            reached = _ADDRESS.match(text, m.start(), m.end() + MAX_HOST // 2 * _LABEL + _LABEL).end()
        b = max(b, reached)
        if a > end:
            if end > 0:
                yield start, end
                done = end
            start = a
        start, end = max(min(start, a), done), b
    if end > 0:
        yield start, end


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Certain spans, and those the model adds; both by kind, then by start."""
    if not _HINT.search(text):
        return [], []
    certain, added = pattern_spans(text), []
    for start, end in _places(text, certain):
        tokens = [m[0] for m in _TOKEN.finditer(text, start, end)]
        edges = np.cumsum([start] + [len(t) for t in tokens])
        taken = np.zeros(len(tokens), dtype=bool)
        for _, a, b in certain:
            if a < end and b > start:
                taken |= (edges[1:] > a) & (edges[:-1] < b)
        added += [(k, int(edges[i]), int(edges[j])) for k, i, j in decode(tokens, weights, taken)]
    return certain, sorted(added)


#: Numbers that are no personal data: dates, times, versions, amounts, book and order numbers.
_HARMLESS = (
    "2024-01-31", "31.01.2024", "12:30:15", "1.2.3", "10.4", "1,000,000", "978-3-16-148410-0", "2019-2023",
    "3.14159265", "100 000", "20240131123000", "555 1234", "12 34 56", "1/2", "99.95", "0123456789012345",
)


def _disguises(kind: int, span: str) -> list[str]:
    """Other ways to write the same personal data."""
    if kind == 0:
        name, _, host = span.partition("@")
        return [f"{name} (at) {host}", f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host}", f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name}(at){host.replace('.', '(dot)')}"]
    if kind == 1:
        return [span.replace(".", "[.]"), span.replace(".", " . ")]
    digits = _digits(span)
    if kind == 2:
        return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    return [f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}"]


def training_examples(texts: list[str], places: int = TRAINING_PLACES, seed: int = 0) -> list[tuple[list[str], list[Span]]]:
    """Places of certain spans as they are, disguised, and with harmless numbers instead."""
    rng, examples = np.random.default_rng(seed), []

    def add(before: str, middle: str, after: str, kind: int | None) -> None:
        parts = [[m[0] for m in _TOKEN.finditer(x)] for x in (before, middle, after)]
        i, j = len(parts[0]), len(parts[0]) + len(parts[1])
        examples.append((sum(parts, []), [] if kind is None else [(kind, i, j)]))

    quota, plain = dict.fromkeys(range(len(KINDS)), places // len(KINDS)), places
    for text in texts:
        certain = pattern_spans(text)
        for m in _HINT.finditer(text):
            if plain and all(abs(m.start() - a) > 2 * _CONTEXT for _, a, _ in certain):
                plain -= 1
                add(text[max(m.start() - 20, 0) : m.start()], text[m.start() : m.end() + 20], "", None)
                break
        for kind, a, b in certain:
            before, after = text[max(a - 15, 0) : a], text[b : b + 15]
            if quota[kind] and not _HINT.search(before + after):
                quota[kind] -= 1
                add(before, text[a:b], after, kind)
                forms = _disguises(kind, text[a:b])
                add(before, forms[rng.integers(len(forms))], after, kind)
                add(before, _HARMLESS[rng.integers(len(_HARMLESS))], after, None)
    return examples


def learn(documents: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Fit the model on at most ``max_documents`` distinct texts.

    Each kind has a share of texts with a certain span of it, however rare
    they are, chosen by a hash.  A kind without any certain span in the whole
    corpus has nothing to learn from; a warning names it.
    """
    ship_package(documents.sparkSession)
    groups = range(len(KINDS) + 1)

    @F.arrow_udf("array<int>")
    def kinds(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({k for k, _, _ in pattern_spans(t)}) or [len(KINDS)] for t in texts.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<string>")
    def stretches(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            found = pattern_spans(text)
            spans = [s for k in range(len(KINDS)) for s in [s for s in found if s[0] == k][:5]]
            hint = _HINT.search(text)
            out.append([text[max(a - 100, 0) : b + 100] for _, a, b in spans] or [text[max(hint.start() - 100, 0) : hint.end() + 100]])
        return pa.array(out, pa.list_(pa.string()))

    hinted = documents.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("order"))
    held = written(hinted.select("order", F.explode(kinds("text")).alias("kind")).distinct(), "kinds-of-texts")
    share = max_documents // len(groups)
    chosen = [[r["order"] for r in held.where(F.col("kind") == k).select("order").orderBy("order").limit(share).collect()] for k in groups]
    if missing := [name for name, orders in zip(KINDS, chosen) if not orders]:
        warnings.warn(f"no text holds {', '.join(missing)} in the usual form, so disguised forms are not learned")
    rows = (
        hinted.where(F.col("order").isin(sorted({o for orders in chosen for o in orders})))
        .dropDuplicates(["order"])
        .select("order", stretches("text").alias("parts"))
        .orderBy("order")
        .collect()
    )
    return fit(training_examples([p for r in rows for p in r["parts"]]))


_SPAN_TYPE = "array<struct<kind: int, start: int, end: int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def personal_data(weights: np.ndarray, text: str | Column = "text") -> Column:
    """Struct column with the ``certain`` and the ``added`` spans of a text (code points)."""

    @F.arrow_udf(f"struct<certain: {_SPAN_TYPE}, added: {_SPAN_TYPE}>")
    def find(texts: pa.Array) -> pa.Array:
        found = [find_spans(t or "", weights) for t in texts.to_pylist()]
        name = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pa.StructArray.from_arrays(
            [pa.array([name(f[i]) for f in found], _ARROW_SPANS) for i in range(2)], names=["certain", "added"]
        )

    return find(text)


def masked(weights: np.ndarray, text: str | Column = "text") -> Column:
    """The text with every span replaced by its kind, such as ``<EMAIL>``; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            spans = sorted((s for part in find_spans(value or "", weights) for s in part), key=lambda s: (s[1], -s[2]))
            if spans:
                parts, at = [], 0
                for kind, a, b in spans:
                    if a >= at:
                        parts += [value[at:a], f"<{KINDS[kind].upper()}>"]
                    at = max(at, b)
                value = "".join([*parts, value[at:]])
            out.append(value)
        return pa.array(out, pa.string())

    return mask(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(spans), one), ",")


def _count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place all personal data in every document."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", personal_data(learn(documents)).alias("found"))
    certain = F.col("found.certain")
    return found.select(
        "doc_id",
        *(_count_of(certain, kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)),
        F.sha2(_listed(certain).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat(certain, "found.added")).alias("spans"),
    )
