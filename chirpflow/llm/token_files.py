"""Store token ids of documents so that single documents can be read back.

Each document is one zstandard frame with its own checksum, led by a
skippable frame that names the document.  A file ends in the seek table of
zstandard's seekable format, itself a skippable frame, which lists the size
and a checksum of every document: a reader fetches the table from the end and
decompresses only what it wants, and plain zstandard tools read the whole
file.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.storage import open_folder, written
from chirpflow.session import new_output_dir, read_table, ship_package

END_ID = 2
FILE_BYTES = 128 << 20
_TEXTS_PER_STEP = 1_000

_NAME_MAGIC, _TABLE_MAGIC, _FOOT_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Seek table entry: stored size, size in memory, low half of the content's XXH64.
_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("check", "<u4")])
_WITH_CHECKS = 0x80


#: White space other than the space and the line feed.
_RARE_SPACE = re.compile(r"[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class WordEncoder:
    """Token ids of whole texts, remembering the words it has seen.

    A space between two visible characters always starts a new word of a
    byte-level tokenizer, so the ids of a text are those of its parts cut at
    such spaces, and only new words go through the tokenizer.  A text with
    other white space beside a space, or with a special token written out,
    goes through it whole.
    """

    _WORDS_PER_CALL = 50
    _REMEMBERED = 1_000_000

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        size = self._tokenizer.get_vocab_size()
        self.dtype = "<u2" if size <= 1 << 16 else "<u4"
        self._opens = np.zeros(size, dtype=bool)
        for token, number in self._tokenizer.get_vocab().items():
            self._opens[number] = token[0] == "Ġ"
        self._known: dict[str, bytes] = {}
        self._heads: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.dtype) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Ids of words that follow a space; many go through the tokenizer at once."""
        groups = [words[i : i + self._WORDS_PER_CALL] for i in range(0, len(words), self._WORDS_PER_CALL)]
        for group, ids in zip(groups, self._ids([" " + " ".join(g) for g in groups])):
            data, edges = ids.tobytes(), (np.flatnonzero(self._opens[ids]) * ids.itemsize).tolist()
            self._known.update(zip(group, [data[a:b] for a, b in zip(edges, [*edges[1:], len(data)])]))

    def _goes_whole(self, text: str) -> bool:
        return (
            not text
            or text[0] == " "
            or text[-1] == " "
            or "  " in text
            or " \n" in text
            or "\n " in text
            or any(token in text for token in self._added)
            or _RARE_SPACE.search(text) is not None
        )

    def _ids_of_words(self, words: list[str], first: list[str]) -> list[bytes]:
        """Ids of distinct words after a space, then of first words."""
        if len(self._known) > self._REMEMBERED:
            self._known.clear()
            self._heads.clear()
        known = self._known
        found = [*map(known.get, words)]
        missing = [n for n, ids in enumerate(found) if ids is None]
        new = {words[n] for n in missing}
        # Marks after a letter or digit are always tokens of their own.
        marked = [(p, core) for p in new if (core := p.rstrip(string.punctuation)) != p and core[-1:].isalnum()]
        new.difference_update(p for p, _ in marked)
        self._learn([*new.union(core for _, core in marked if core not in known)])
        heads = list({*first, *(p[len(core) :] for p, core in marked)}.difference(self._heads))
        self._heads.update(zip(heads, [ids.tobytes() for ids in self._ids(heads)]))
        known.update((p, known[core] + self._heads[p[len(core) :]]) for p, core in marked)
        for n in missing:
            found[n] = known[words[n]]
        return found + [self._heads[word] for word in first]

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts that may be cut at spaces; each distinct word is looked up once."""
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        edges = parts.offsets.to_numpy()
        distinct = parts.values.dictionary_encode()
        codes, words = distinct.indices.to_numpy().astype(np.int64), distinct.dictionary.to_numpy(zero_copy_only=False)
        first = words[codes[edges[:-1]]].tolist()
        # First words follow no space, so they have ids of their own behind those of the others.
        codes[edges[:-1]] = len(words) + np.arange(len(first))
        used = np.flatnonzero(np.bincount(codes)[: len(words)])
        found = self._ids_of_words(words[used].tolist(), first)
        lengths = np.zeros(len(words) + len(first), np.int64)
        lengths[np.append(used, np.arange(len(words), len(lengths)))] = np.fromiter(map(len, found), np.int64, len(found))
        lengths //= np.dtype(self.dtype).itemsize
        starts = np.cumsum(lengths) - lengths
        counts = lengths[codes]
        ends = np.cumsum(counts)
        places = np.repeat(starts[codes] - ends + counts, counts)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(found), self.dtype)[places]
        cuts = [0, *ends[edges[1:] - 1].tolist()]
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as unsigned little-endian numbers of ``dtype``."""
        whole = [self._goes_whole(text) for text in texts]
        as_they_are = iter(self._ids([text for text, w in zip(texts, whole) if w]))
        cut = [text for text, w in zip(texts, whole) if not w]
        from_words = iter(self._encode_cut(cut) if cut else ())
        return [next(as_they_are).tobytes() if w else next(from_words) for w in whole]


class FrameWriter:
    """Append documents to an open file as frames; ``close`` adds the seek table."""

    def __init__(self, out) -> None:
        self._out, self._entries = out, []
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.size = 0

    def add(self, name: bytes, ids: bytes) -> None:
        data = struct.pack("<II", _NAME_MAGIC, len(name)) + name + self._compressor.compress(ids)
        self._out.write(data)
        self._entries.append((len(data), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.size += len(data)

    def close(self) -> None:
        table = np.array(self._entries, dtype=_ENTRY).tobytes()
        foot = struct.pack("<IBI", len(self._entries), _WITH_CHECKS, _FOOT_MAGIC)
        self._out.write(struct.pack("<II", _TABLE_MAGIC, len(table) + len(foot)) + table + foot)
        self._out.close()


class FrameReader:
    """Read single documents of a file by number."""

    def __init__(self, source) -> None:
        self._source = source
        size = source.size()
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != _FOOT_MAGIC or flags != _WITH_CHECKS:
            raise ValueError("the file has no seek table with checksums")
        source.seek(size - 9 - count * _ENTRY.itemsize)
        self._table = np.frombuffer(source.read(count * _ENTRY.itemsize), dtype=_ENTRY)
        self._starts = np.cumsum(self._table["stored"], dtype=np.int64) - self._table["stored"]
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._table)

    def read(self, number: int) -> tuple[bytes, bytes]:
        """Name and ids of one document; a damaged frame raises an error."""
        entry = self._table[number]
        if self._source.tell() != self._starts[number]:
            self._source.seek(int(self._starts[number]))
        data = self._source.read(int(entry["stored"]))
        magic, length = struct.unpack_from("<II", data)
        ids = self._decompressor.decompress(data[8 + length :]) if entry["plain"] else b""
        if magic != _NAME_MAGIC or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["check"]:
            raise ValueError(f"document {number} is damaged")
        return data[8 : 8 + length], ids


_encoders: dict[int, WordEncoder] = {}


def write_token_files(
    documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Encode documents and write their ids in rising order of ``doc_id``.

    Takes ``doc_id, text``; other columns are ignored.  ``end_id`` closes
    every document; a null text is only that, and null ids come first.
    Returns one row per file, in order: file, part, documents, tokens, width
    (bytes per id).
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = documents.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(tokenizer.value)
        encoder = _encoders[key]
        width = np.dtype(encoder.dtype).itemsize
        end = end_id.to_bytes(width, "little")
        fs, folder = open_folder(path)
        fs.create_dir(folder)
        part, number, writer = TaskContext.get().partitionId(), 0, None

        def close() -> pa.RecordBatch:
            writer.close()
            row = {"file": name, "part": part << 32 | number, "documents": count, "tokens": tokens, "width": width}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            ids, texts = batch.column("name").to_pylist(), batch.column("text").to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_STEP):
                step = slice(start, start + _TEXTS_PER_STEP)
                for doc_id, data in zip(ids[step], encoder.encode(texts[step])):
                    if writer is None:
                        name, count, tokens = f"{part:08d}-{number:04d}-{uuid.uuid4().hex}.zst", 0, 0
                        writer = FrameWriter(fs.open_output_stream(f"{folder}/{name}", compression=None))
                    writer.add((doc_id or "").encode(), data + end)
                    count, tokens = count + 1, tokens + len(data) // width + 1
                    if writer.size >= file_bytes:
                        yield close()
                        number, writer = number + 1, None
        if writer is not None:
            yield close()

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    files = (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.col("doc_id").cast("string").alias("name"), "text")
        .mapInArrow(write, "file string, part long, documents long, tokens long, width long")
    )
    return written(files, "token-file-list").orderBy("part")


def read_token_files(files: DataFrame, path: str) -> DataFrame:
    """Read all documents back: doc_id (as text, null if it was), start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before; the checksum is that of
    the ids as unsigned 32-bit little-endian numbers.
    """
    spark = files.sparkSession
    ship_package(spark)
    listed, start = [], 0
    for r in files.collect():  # one row per file
        listed.append((r["file"], start, r["width"]))
        start += r["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = open_folder(path)
        for batch in batches:
            for name, start, width in zip(*(c.to_pylist() for c in batch.columns)):
                with fs.open_input_file(f"{folder}/{name}") as source:
                    reader, rows = FrameReader(source), []
                    for number in range(len(reader)):
                        doc_id, data = reader.read(number)
                        ids = np.frombuffer(data, f"<u{width}")
                        rows.append((doc_id.decode() or None, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), *[pa.int64()] * 3))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    table = spark.createDataFrame(listed, "file string, start long, width int")
    return table.repartition(max(len(listed), 1)).mapInArrow(
        read, "doc_id string, start long, n_tokens long, ids_crc32 long"
    )


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, store the ids, and list what the files hold."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_output_dir(spark, "token-files")
    found = read_token_files(write_token_files(documents, tokenizer, path), path)
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
