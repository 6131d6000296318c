"""Piece transducer against the SentencePiece library; texts are made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chirpflow.llm import segmentation
from chirpflow.llm.segmentation import PieceTransducer, decoded, encoded, read_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   ", "a  b", "\n\n x", "日本語 𝔘 é", "▁ a▁▁b", " " * 40 + "x ", "\0 a", "a\tb\r\n", "..!!--- 12345", "ab" * 5000]


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(MODEL)


def test_encoding_equals_library(spark, small_dir, pieces):
    library, machine = SentencePieceProcessor(model_file=MODEL), PieceTransducer(pieces)
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("abcdefghilmnorstu  .,-é語", k=rng.randrange(40))) for _ in range(5000)]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    for text in texts:
        ids = machine.encode(text)
        assert ids.tolist() == library.encode(text)
        assert machine.decode(ids) == text.replace("▁", " ")


def test_texts_solved_together_equal_library(pieces, monkeypatch):
    """Few words are kept and blocks are small, so that both are renewed many times."""
    for name, value in {"_REMEMBERED": 300, "_REMEMBERED_PAIRS": 300, "_SIDE_BY_SIDE": 150, "_TEXTS_PER_STEP": 200}.items():
        monkeypatch.setattr(segmentation, name, value)
    library, machine = SentencePieceProcessor(model_file=MODEL), PieceTransducer(pieces)
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choices("abcdeeeinnrst  \n,-é語𝔘▁", k=rng.randrange(60))) for _ in range(3000)]
    assert [ids.tolist() for ids in machine.encode_all(texts)] == library.encode(texts)
    assert len(machine._known) < 300 + 200 * 60


def test_columns_and_odd_rows(spark, pieces):
    rows = [(1, None), (2, ""), (3, "one é 𝔘"), (3, "one é 𝔘"), (None, " x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = docs.withColumn("ids", encoded(spark, pieces))
    got = ids.select("text", F.size("ids").alias("n"), decoded(spark, pieces).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in got) and sum(r.n == 0 for r in got) == 2
    assert docs.limit(0).select(encoded(spark, pieces)).count() == 0
