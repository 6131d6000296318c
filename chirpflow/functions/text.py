"""Column functions for cleaning, decoding and tokenizing tweet text.

Every function maps a Column to a Column with built-in Spark expressions,
so the work stays in the JVM and inside whole-stage code generation where
Spark supports it.  Null input gives null output throughout.
"""

from __future__ import annotations

import html.entities
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.functions import patterns as P


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------


def lowercase(c) -> Column:
    """Full Unicode lower case (final sigma and dotted capital I included)."""
    return F.lower(_col(c))


def strip_links(c) -> Column:
    """Delete link-like runs, which include e-mail addresses and word.word."""
    return F.regexp_replace(_col(c), P.LINK, "")


def strip_hash_marks(c) -> Column:
    """Delete every '#', keeping the tag's word."""
    return F.translate(_col(c), "#", "")


def strip_digits(c) -> Column:
    """Delete ASCII digits, also inside words."""
    return F.regexp_replace(_col(c), P.ASCII_DIGITS, "")


def drop_words(c, stop_words: Iterable[str]) -> Column:
    """Split on single spaces, drop stop words and '@' pieces, rejoin.

    Only the space character separates pieces; tabs and newlines stay
    inside them.  When the stop words hold the empty string, empty pieces
    drop too, which collapses runs of spaces.
    """
    words = sorted(set(stop_words))
    pieces = F.split(_col(c), " ", -1)
    if words:
        stop = F.array(*[F.lit(w) for w in words])
        kept = F.filter(
            pieces, lambda p: ~F.array_contains(stop, p) & ~p.startswith("@")
        )
    else:
        kept = F.filter(pieces, lambda p: ~p.startswith("@"))
    return F.array_join(kept, " ")


def clean(c, stop_words: Iterable[str]) -> Column:
    """Lower case, strip links, hash marks and digits, then drop words."""
    text = strip_digits(strip_hash_marks(strip_links(lowercase(c))))
    return drop_words(text, stop_words)


# ---------------------------------------------------------------------------
# HTML entities
# ---------------------------------------------------------------------------

# Named entities: the HTML 4 names of Python's standard library.
_NAMED = dict(sorted(html.entities.name2codepoint.items()))


def _cp1252_char(value: int) -> str | None:
    try:
        return bytes([value]).decode("cp1252")
    except UnicodeDecodeError:
        return None


# Numbers 128 to 159 read as Windows code page 1252; None where it has no
# character.
_CP1252 = {v: _cp1252_char(v) for v in range(0x80, 0xA0)}


def _map_literal(pairs: dict) -> Column:
    keys = [F.lit(k) for k in pairs]
    values = [F.lit(v) for v in pairs.values()]
    return F.map_from_arrays(F.array(*keys), F.array(*values))


def _code_point_char(number: Column) -> Column:
    """The one-character string of a code point held as a long.

    A leading 'A' keeps a decoded U+FEFF from being read as a byte order mark.
    """
    utf32 = F.unhex(F.concat(F.lit("00000041"), F.lpad(F.hex(number), 8, "0")))
    return F.substring(F.decode(utf32, "UTF-32"), 2, 1)


def _decode_number(digits: Column, base: int) -> Column:
    """Character for a decimal or hex string, or null when it has none."""
    if base == 16:
        ok = digits.rlike("^[0-9a-fA-F]+$")
        significant = F.regexp_replace(digits, "^0+", "")
        small = F.length(significant) <= 7
        value = F.conv(digits, 16, 10).cast("long")
    else:
        ok = digits.rlike("^[0-9]+$")
        significant = F.regexp_replace(digits, "^0+", "")
        small = F.length(significant) <= 8
        value = digits.try_cast("long")
    cp1252 = F.try_element_at(
        _map_literal({k: v for k, v in _CP1252.items()}), value.cast("int")
    )
    char = (
        F.when(~ok | ~small, F.lit(None))
        .when((value >= 0x80) & (value <= 0x9F), cp1252)
        .when((value >= 0xD800) & (value <= 0xDFFF), F.lit(None))
        .when(value <= 0x10FFFF, _code_point_char(value))
    )
    return char


def decode_entities(c, keep: Iterable[str] = (), remove_illegal: bool = True) -> Column:
    """Decode HTML character entities in one left-to-right pass.

    ``&#nnn;`` is decimal, ``&#xhh;`` or ``&xhh;`` hex, otherwise the body is
    an HTML 4 entity name.  Numbers 128 to 159 are read as code page 1252.
    Entities whose names are in ``keep`` stay as written.  Entities that
    cannot be decoded are deleted, or left as written when
    ``remove_illegal`` is false.  Decoded text is never decoded again.
    """
    keep = sorted(set(keep))
    named = _map_literal(_NAMED)

    def convert(piece: Column) -> Column:
        # "&body;" -> "body": bodies hold neither ';' nor '&'.
        body = F.substring_index(F.substring_index(piece, ";", 1), "&", -1)
        is_entity = piece.rlike(P.ENTITY)
        hex_hash = body.startswith("#x") & (F.length(body) > 2)
        dec_hash = body.startswith("#") & ~hex_hash & (F.length(body) > 1)
        hex_bare = body.startswith("x") & (F.length(body) > 1)
        name_code = F.try_element_at(named, body)
        decoded = (
            F.when(hex_hash, _decode_number(F.substring(body, 3, 1 << 30), 16))
            .when(dec_hash, _decode_number(F.substring(body, 2, 1 << 30), 10))
            .when(hex_bare, _decode_number(F.substring(body, 2, 1 << 30), 16))
            .otherwise(
                F.when(name_code.isNotNull(), _code_point_char(name_code.cast("long")))
            )
        )
        if keep:
            kept_name = (
                ~hex_hash & ~dec_hash & ~hex_bare
                & F.array_contains(F.array(*[F.lit(k) for k in keep]), body)
            )
            decoded = F.when(kept_name, piece).otherwise(decoded)
        fallback = F.lit("") if remove_illegal else piece
        return F.when(is_entity, F.coalesce(decoded, fallback)).otherwise(piece)

    text = _col(c)
    pieces = F.regexp_extract_all(text, F.lit(P.ENTITY_PIECE), 0)
    decoded = F.array_join(F.transform(pieces, convert), "")
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)


# ---------------------------------------------------------------------------
# Tokenizing
# ---------------------------------------------------------------------------


def cap_symbol_runs(c) -> Column:
    """Shorten 4+ copies of one non-alphanumeric character to three."""
    return F.regexp_replace(_col(c), P.SYMBOL_RUN, "$1$1$1")


def shorten_repeats(c) -> Column:
    """Shorten any character but newline repeated 4+ times to three copies."""
    return F.regexp_replace(_col(c), P.CHARACTER_RUN, "$1$1$1")


def strip_handles(c) -> Column:
    """Replace each Twitter handle with one space."""
    return F.regexp_replace(_col(c), P.HANDLE, " ")


def fold_case(tokens) -> Column:
    """Lower-case each token unless it contains an emoticon."""
    return F.transform(
        _col(tokens),
        lambda t: F.when(t.rlike(P.EMOTICON_ANYWHERE), t).otherwise(F.lower(t)),
    )


def is_emoticon(token) -> Column:
    """True when the whole token is one emoticon."""
    return _col(token).rlike(P.EMOTICON_WHOLE)


def mark_unclosed(c) -> Column:
    """Replace every ``<`` that has no ``>`` before the next space by a stand-in.

    The text is read once, in pieces that end at a ``>`` or a space, so a long
    text full of ``<`` takes no longer than any other.
    """
    c = _col(c)
    pieces = F.regexp_extract_all(c, F.lit(P.UP_TO_CLOSE), 0)
    marked = F.transform(pieces, lambda p: F.when(p.endswith(">"), p).otherwise(F.translate(p, "<", P.OPEN_MARK)))
    return F.when(c.contains("<") & ~c.contains(P.OPEN_MARK), F.array_join(marked, "")).otherwise(c)


def _tokens_of(text: Column) -> Column:
    """Token classes matched left to right; null for null."""
    plain = lambda part: F.regexp_extract_all(part, F.lit(P.TOKEN), 0)
    anywhere = lambda part: F.regexp_extract_all(part, F.lit(P.TOKEN_ANYWHERE), 0)
    parts = F.transform(
        F.split(text, P.BETWEEN_TOKENS), lambda part: F.when(part.rlike(P.LONG_RUN_WITH_MATCH), anywhere(part)).otherwise(plain(part))
    )
    long_run = text.rlike(P.LONG_RUN) & text.rlike(P.LONG_RUN_WITH_MATCH)
    found = lambda: F.when(long_run, F.flatten(parts)).otherwise(plain(text))
    restored = F.transform(found(), lambda token: F.translate(token, P.OPEN_MARK, "<"))
    return F.when(text.contains(P.OPEN_MARK), restored).otherwise(found())


def tokenize(
    c,
    preserve_case: bool = True,
    reduce_len: bool = False,
    strip_handles_first: bool = False,
) -> Column:
    """Split text into social-media tokens, keeping order and repeats.

    Entities are decoded, handles optionally replaced, runs optionally
    shortened and symbol runs capped; then the token classes are matched
    left to right.  ``preserve_case=False`` lower-cases tokens that hold no
    emoticon.
    """
    text = decode_entities(c)
    if strip_handles_first:
        text = strip_handles(text)
    if reduce_len:
        text = shorten_repeats(text)
    # A one-element list keeps the text from being worked out once for each use.
    marked = F.transform(F.array(cap_symbol_runs(text)), mark_unclosed)
    tokens = F.get(F.transform(marked, _tokens_of), F.lit(0))
    if not preserve_case:
        tokens = fold_case(tokens)
    return tokens


def pad(ids, n: int, pad_id: int = 0) -> Column:
    """Keep the first ``n`` ids, or append ``pad_id`` until there are ``n``."""
    ids = _col(ids)
    padded = F.concat(ids, F.array_repeat(F.lit(pad_id), n))
    return F.slice(padded, 1, n)


def trim_space(c) -> Column:
    """Strip leading and trailing Unicode whitespace, as str.strip does."""
    return F.regexp_replace(_col(c), P.EDGE_SPACE, "")
