"""Stored token ids against the tokenizer itself; texts are made up for the test."""

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from chirpflow.llm.token_files import FrameReader, FrameWriter, WordEncoder, read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a   b\n\n c", "a\n b \nc", "x\0y z", "  a  b", "don't we'll", "<|endoftext|> x", "a<|endoftext|>b <|endoftext", "日本 語 🙂 é\r\n\t z", "  1 2  !!"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_encoder_equals_tokenizer(spark, small_dir, tokenizer):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    encoder = WordEncoder(open(FILE, encoding="utf-8").read())
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

        def get(self, word, default=None):
            self.lookups += 1
            return super().get(word, default)

    encoder = WordEncoder(open(FILE, encoding="utf-8").read())
    encoder._known = known = Counted()
    once = encoder.encode(["one two three"])[0]
    known.lookups = 0
    assert encoder.encode(["one two three"] * 500) == [once] * 500
    assert known.lookups <= 4


def test_frames_are_independent_and_checked():
    out = io.BytesIO()
    close, out.close = out.close, lambda: None
    writer = FrameWriter(out)
    for i in range(5):
        writer.add(b"%d" % i, bytes([i]) * 100 * i)
    writer.close()
    data = out.getvalue()
    reader = FrameReader(pa.BufferReader(data))
    assert len(reader) == 5 and reader.read(3) == (b"3", b"\3" * 300) and reader.read(0) == (b"0", b"")
    damaged = bytearray(data)
    damaged[data.index(b"\3" * 2) if b"\3" * 2 in data else 60] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        for i in range(5):
            FrameReader(pa.BufferReader(bytes(damaged))).read(i)
    close()


def test_files_hold_all_documents_in_order(spark, tmp_path, tokenizer):
    rows = [(i * 37 % 101, f"text {i} " * (i % 9)) for i in range(101)] + [(None, "no id"), (500, None), (500, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, part int")
    path = str(tmp_path / "ids")
    files = write_token_files(docs, FILE, path, file_bytes=600)
    assert files.count() > 3
    got = sorted(((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(files, path).collect()))
    start = 0
    for (at, doc_id, n, crc), (expected, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (at, doc_id, n) == (start, None if expected is None else str(expected), len(ids))
        assert crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += n
    empty = str(tmp_path / "none")
    assert read_token_files(write_token_files(docs.limit(0), FILE, empty), empty).count() == 0
