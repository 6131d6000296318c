"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A model file is compiled into three machines.  The normaliser turns spaces
into the meta symbol and adds one in front.  The piece machine reads a piece's
characters and writes its id, at a weight of minus its score; characters of no
piece leave through arcs that write their bytes.  The third machine accepts a
sequence of ids only if every two neighbours are what the merges of the model
make of their joined text; others cost infinitely much.  Composed with an
input, the cheapest path in the tropical semiring (add along a path, keep the
least) is the model's own encoding.

No piece has a meta symbol after another character, so a text falls apart
before each run of meta symbols, and every part is solved once.
"""

from __future__ import annotations

import math
import os
import re
import sys
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.session import read_table, ship_package

META = "▁"
#: Words whose ids are kept for the next texts.
_REMEMBERED = 400_000
#: Neighbours whose verdict is kept.
_REMEMBERED_PAIRS = 2_000_000
#: Parts up to this length are solved side by side, if there are enough of them.
_SIDE_BY_SIDE_LENGTH = 48
_SIDE_BY_SIDE = 10_000
_FEW = 100
_TEXTS_PER_STEP = 1_000
_BYTE = re.compile("<0x([0-9A-F]{2})>")
#: Last piece of a beginning that no path reaches.
_UNREACHED = -2
_NO_KEY = np.iinfo(np.int64).min


class _Arcs:
    """Arcs from (state, label) to a value, looked up for whole arrays; -1 where there is none.

    A hash table that is at most a quarter full; a taken place sends a key to the next one.
    """

    def __init__(self, labels: int, arcs: dict[tuple[int, int], int] | None = None) -> None:
        self._labels, self._count = labels, 0
        self._clear(1 << 10)
        if arcs:
            states = np.array(list(arcs), np.int64)
            self.add(self.keys(states[:, 0], states[:, 1]), np.fromiter(arcs.values(), np.int32, len(arcs)))

    def __len__(self) -> int:
        return self._count

    def _clear(self, size: int) -> None:
        self._keys, self._values = np.full(size, _NO_KEY), np.full(size, -1, np.int32)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self._keys).bit_length())).astype(np.int64)

    def keys(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._labels + labels

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add arcs with new keys, each once."""
        self._count += len(keys)
        if 4 * self._count > len(self._keys):
            old = self._keys != _NO_KEY
            keys, values = np.append(self._keys[old], keys), np.append(self._values[old], values)
            self._clear(1 << (4 * self._count).bit_length())
        place = self._place(keys)
        while len(keys):
            free = self._keys[place] == _NO_KEY
            self._keys[place[free]] = keys[free]
            # Of several keys at one free place the last stays.
            stays = self._keys[place] == keys
            self._values[place[stays]] = values[stays]
            keys, values, place = keys[~stays], values[~stays], (place[~stays] + 1) % len(self._keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        place = self._place(keys)
        there = self._keys[place]
        found = np.where(there == keys, self._values[place], -1)
        open_ = np.flatnonzero((there != keys) & (there != _NO_KEY))
        while len(open_):
            place[open_] = (place[open_] + 1) % len(self._keys)
            there = self._keys[place[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self._values[place[open_[hit]]]
            open_ = open_[~hit & (there != _NO_KEY)]
        return found


class PieceTransducer:
    """Encode and decode with the pieces (text, score) of a merge model, by id."""

    def __init__(self, pieces: list[tuple[str, float]], specials: int = 3) -> None:
        self.pieces = pieces
        self._bytes = {int(m[1], 16): i for i, (p, _) in enumerate(pieces) if (m := _BYTE.fullmatch(p))}
        self._ids = {p: i for i, (p, _) in enumerate(pieces) if i >= specials and not _BYTE.fullmatch(p)}
        self._weights = [-score for _, score in pieces]
        #: Every ending of a piece.
        self._ends = {p[n:] for p in self._ids for n in range(len(p))}
        #: Characters in each piece; none for bytes, at the end.
        self._lengths = [len(p) for p, _ in pieces] + [0]
        self._neighbours: dict[tuple[int, int], float] = {}
        self._states: dict[int, list[tuple[float, str, str]]] = {}
        self._compile_arcs()
        self._packed = [array("i", [i]).tobytes() for i in range(len(pieces))]
        self._known: dict[str, bytes] = {}
        self._texts = np.array([p.replace(META, " ") for p, _ in pieces], dtype=object)
        self._texts[:specials] = ""
        for byte, i in self._bytes.items():
            self._texts[i] = chr(byte) if byte < 128 else ""
        self._high = {i: b for b, i in self._bytes.items() if b >= 128}
        self._is_high = np.isin(np.arange(len(pieces)), list(self._high))

    def _compile_arcs(self) -> None:
        """The piece machine as arrays, for many parts at once."""
        letters = {c: i for i, c in enumerate(sorted({c for p in self._ids for c in p}))}
        self._letters = np.full(sys.maxunicode + 1, -1, np.int32)
        self._letters[[ord(c) for c in letters]] = range(len(letters))
        self._letter_pieces = np.array([self._ids.get(c, -1) for c in letters], np.int32)
        self._piece_lengths = np.array(self._lengths, np.int32)
        #: From a piece and one more character to the longer piece.
        self._longer = _Arcs(
            len(letters), {(self._ids[p[:-1]], letters[p[-1]]): i for p, i in self._ids.items() if p[:-1] in self._ids}
        )
        #: From an ending of a piece and the character before it to the longer ending.
        ends = {e: i for i, e in enumerate(e for e in self._ends if e)}
        self._before = _Arcs(len(letters), {(ends[e[1:]], letters[e[0]]): i for e, i in ends.items() if len(e) > 1})
        self._end_pieces = np.array([self._ids.get(e, -1) for e in ends], np.int32)
        self._letter_ends = np.array([ends.get(c, -1) for c in letters], np.int32)
        #: From a piece (plus 1; 0 is a start) and the next one to 1 if they may be neighbours, else 0.
        self._allowed = _Arcs(len(self.pieces))

    def _merges(self, piece: int) -> list[tuple[float, str, str]]:
        """How the merges make a piece of its characters: always the best score first, then the leftmost.

        For every state the weight of its next merge, its first and its last
        symbol; no more merges weigh infinitely much.  Empty if the merges end
        in several symbols.
        """
        states = self._states.get(piece)
        if states is None:
            states, symbols = [], [*self.pieces[piece][0]]
            while not states or states[-1][0] < math.inf:
                best, at = math.inf, -1
                for k in range(len(symbols) - 1):
                    joined = self._ids.get(symbols[k] + symbols[k + 1])
                    if joined is not None and self._weights[joined] < best:
                        best, at = self._weights[joined], k
                states.append((best, symbols[0], symbols[-1]))
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]] if at >= 0 else symbols[at : at + 2]
            self._states[piece] = states = states if len(symbols) == 1 else []
        return states

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave these pieces next to each other; left is -1 at a start.

        Each side merges as it does alone until a merge across their border is the next.
        """
        after = self._merges(right)
        if left < 0 or not after:
            return bool(after)
        before = self._merges(left)
        if not before:
            return False
        i = j = 0
        while True:
            (own, _, end), (other, start, _) = before[i], after[j]
            joined = self._ids.get(end + start)
            if joined is not None and self._weights[joined] < own and self._weights[joined] <= other:
                return False
            if own == other == math.inf:
                return True
            if own <= other:
                i += 1
            else:
                j += 1

    def _neighbour_cost(self, left: int, right: int) -> float:
        """0 where the pieces may be neighbours, else infinite."""
        cost = self._neighbours.get((left, right))
        if cost is None:
            if len(self._neighbours) >= _REMEMBERED:
                self._neighbours.clear()
            cost = self._neighbours[left, right] = 0.0 if self._stay_apart(left, right) else math.inf
        return cost

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each piece on the right costs nothing after the one on its left."""
        keys = self._allowed.keys(left + 1, right)
        found = self._allowed.find(keys)
        found[left == _UNREACHED] = 0
        if (found < 0).any():
            new, where = np.unique(keys[found < 0], return_inverse=True)
            pairs = zip(*(x.tolist() for x in np.divmod(new, len(self.pieces))))
            verdicts = np.array([self._stay_apart(a - 1, b) for a, b in pairs], np.int32)
            found[found < 0] = verdicts[where]
            self._allowed.add(new, verdicts)
        return found > 0

    def _last_arc(self, part: str, end: int, steps: dict[int, tuple]) -> tuple[float, int, int]:
        """Least cost of a path up to ``end``, its last piece (-1: bytes) and where that starts.

        ``steps`` has cost and last piece for every earlier position.  At most
        one arc into a position keeps the cost finite, so the search ends with
        it.  It tries the last piece before, one character longer, then the
        character alone, then all pieces that end here.
        """
        ids, ends = self._ids, self._ends
        if part[end - 1] not in ids:
            return steps[end - 1][0], -1, end - 1
        longer = end - 1 - self._lengths[steps[end - 1][1]]
        first = end - 1
        for start in (longer, first):
            piece = ids.get(part[start:end])
            if piece is not None:
                cost, left = steps[start][:2]
                cost += self._weights[piece] + self._neighbour_cost(left, piece)
                if cost < math.inf:
                    return cost, piece, start
        while first and part[first - 1 : end] in ends:
            first -= 1
        best = (math.inf, -1, end - 1)
        for start in range(first, end - 1):
            piece = ids.get(part[start:end])
            if piece is not None:
                cost, left = steps[start][:2]
                best = min(best, (cost + self._weights[piece] + self._neighbour_cost(left, piece), piece, start))
                if best[0] < math.inf:
                    break
        return best

    def _written(self, piece: int, character: str) -> bytes:
        """What an arc writes: its piece, or the bytes of a character of no piece."""
        return self._packed[piece] if piece >= 0 else b"".join(
            self._packed[self._bytes.get(b, 0)] for b in character.encode("utf-8", "replace")
        )

    def _solve(self, part: str) -> bytes:
        """Packed ids along the cheapest path through one part."""
        steps = {0: (0.0, -1, 0)}
        for end in range(1, len(part) + 1):
            steps[end] = self._last_arc(part, end, steps)
        out, end = [], len(part)
        while end:
            _, piece, start = steps[end]
            out.append(self._written(piece, part[start]))
            end = start
        return b"".join(reversed(out))

    def _solve_side_by_side(self, parts: list[str]) -> dict[str, bytes]:
        """Packed ids of parts, longest first, which all take a step of the path search at a time."""
        lengths = np.array([len(p) for p in parts])
        characters = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self._letters[characters]
        starts = np.cumsum(lengths) - lengths
        number = np.repeat(np.arange(len(parts)), lengths)
        letter_at = np.full((lengths[0], len(parts)), -1, np.int32)
        letter_at[np.arange(len(letters)) - starts[number], number] = letters
        # The last piece of every beginning; its length tells where it starts.
        last = np.full((lengths[0] + 1, len(parts)), _UNREACHED, np.int32)
        last[0] = -1
        for end in range(1, lengths[0] + 1):
            rows = np.arange(np.searchsorted(-lengths, -end, "right"))
            letter = letter_at[end - 1, : len(rows)]
            other = letter < 0
            if other.any():
                last[end, rows[other]] = np.minimum(last[end - 1, rows[other]], -1)
                rows, letter = rows[~other], letter[~other]
            # As for a single part: the last piece with one more character, the character alone, then all others.
            before = last[end - 1, rows]
            piece = self._longer.find(self._longer.keys(before, letter))
            left = last[end - 1 - self._piece_lengths[before], rows]
            rest = self._take(last, end, rows, piece, left)
            rows, letter, before = rows[rest], letter[rest], before[rest]
            rest = self._take(last, end, rows, self._letter_pieces[letter], before)
            rows, ending = rows[rest], self._letter_ends[letter[rest]]
            for start in range(end - 2, -1, -1):
                if not len(rows):
                    break
                letter = letter_at[start, rows]
                rows, ending, letter = rows[letter >= 0], ending[letter >= 0], letter[letter >= 0]
                ending = self._before.find(self._before.keys(ending, letter))
                rows, ending = rows[ending >= 0], ending[ending >= 0]
                rest = self._take(last, end, rows, self._end_pieces[ending], last[start, rows])
                rows, ending = rows[rest], ending[rest]
        # Characters of no piece leave as bytes.
        others = np.unique(characters[letters < 0])
        written = np.full((len(others), 4), -1, np.int32)
        for row, character in zip(written, others.tolist()):
            ids = np.frombuffer(self._written(-1, chr(character)), np.int32)
            row[: len(ids)] = ids
        rows = np.flatnonzero(last[lengths, np.arange(len(parts))] != _UNREACHED)
        end, path = lengths[rows], []
        while end.any():
            piece = np.where(end > 0, last[end, rows], -1)
            as_bytes = np.flatnonzero((end > 0) & (piece < 0))
            if len(as_bytes):
                ids = np.full((4, len(rows)), -1, np.int32)
                ids[0] = piece
                places = starts[rows[as_bytes]] + end[as_bytes] - 1
                ids[:, as_bytes] = written[np.searchsorted(others, characters[places])].T
                path += [column for column in ids[::-1] if (column >= 0).any()]
            else:
                path.append(piece)
            end = end - np.where(piece >= 0, self._piece_lengths[piece], end > 0)
        ids = np.stack(path[::-1], axis=1)
        edges = np.cumsum((ids >= 0).sum(axis=1)) * 4
        data = ids[ids >= 0].tobytes()
        return {parts[r]: data[a:b] for r, a, b in zip(rows.tolist(), [0, *edges.tolist()], edges.tolist())}

    def _take(self, last: np.ndarray, end: int, rows: np.ndarray, piece: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Note pieces (-1: none) that may end the beginnings of these rows; returns where none was found."""
        taken = piece >= 0
        taken[taken] = self._may_follow(left[taken], piece[taken])
        last[end, rows[taken]] = piece[taken]
        return ~taken

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; an empty text has none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        found = []
        for start in range(0, len(texts), _TEXTS_PER_STEP):
            cut = [self._parts(text) for text in texts[start : start + _TEXTS_PER_STEP]]
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            self._learn(set().union(*cut).difference(self._known))
            known = self._known.__getitem__
            found += [np.frombuffer(b"".join(map(known, parts)), dtype=np.int32) for parts in cut]
        return found

    def _parts(self, text: str) -> list[str]:
        if not text:
            return []
        parts = text.split(" ")
        if META in text or "" in parts:
            return self._cut((META + text.replace(" ", META)).split(META))
        return parts

    def _cut(self, parts: list[str]) -> list[str]:
        """Parts that each start with their run of meta symbols; a single one goes without saying."""
        out, run = [], META
        for part in parts[1:-1]:
            if part:
                out.append(run + part)
                run = META
            else:
                run += META
        return [*out, run + parts[-1]]

    def _learn(self, parts: set[str]) -> None:
        whole = {part: part if part.startswith(META) else META + part for part in parts}
        short = sorted((w for w in whole.values() if len(w) <= _SIDE_BY_SIDE_LENGTH), key=len, reverse=True)
        if len(self._allowed) > _REMEMBERED_PAIRS:
            self._allowed = _Arcs(len(self.pieces))
        solved = {}
        for start in range(0, len(short) if len(short) >= _FEW else 0, _SIDE_BY_SIDE):
            solved |= self._solve_side_by_side(short[start : start + _SIDE_BY_SIDE])
        self._known.update((part, solved.get(w) or self._solve(w)) for part, w in whole.items())

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids, without the meta symbol put in front."""
        if self._is_high[ids].any():
            parts, pending = [], bytearray()
            for i, piece in zip(ids.tolist(), self._texts[ids].tolist()):
                if i in self._high:
                    pending.append(self._high[i])
                else:
                    parts += [pending.decode("utf-8", "replace"), piece]
                    pending = bytearray()
            text = "".join([*parts, pending.decode("utf-8", "replace")])
        else:
            text = "".join(self._texts[ids].tolist())
        return text.removeprefix(" ")


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, by id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]


_compiled: dict[str, PieceTransducer] = {}


def _transducer(pieces) -> PieceTransducer:
    """The compiled transducer of a broadcast piece list, once per Python process."""
    name = str(pieces._path)
    if name not in _compiled:
        _compiled.clear()
        _compiled[name] = PieceTransducer(pieces.value)
    return _compiled[name]


def encoded(spark: SparkSession, pieces: list[tuple[str, float]], text: str | Column = "text") -> Column:
    """Column with the piece ids of a text; null and empty texts have none."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        machine = _transducer(shared)
        found = machine.encode_all([t or "" for t in texts.to_pylist()])
        offsets = np.cumsum([0] + [len(f) for f in found])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return encode(text)


def decoded(spark: SparkSession, pieces: list[tuple[str, float]], ids: str | Column = "ids") -> Column:
    """Column with the text of piece ids; null stays null."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        machine = _transducer(shared)
        return pa.array([machine.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.string())

    return decode(ids)


def segmented_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they give back its whole text."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = documents.withColumn("ids", encoded(spark, pieces))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "ids",
        (decoded(spark, pieces) == F.col("text")).alias("restored"),
    )
