"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's documents.  All but
the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import decontamination, pii, quality, segmentation, simhash
from chirpflow.llm.storage import written
from chirpflow.session import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that rank below the quality threshold learned from the labels."""
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(model) >= quality.CUT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and correct their lengths."""
    clean = docs.withColumn("text", pii.masked(pii.learn(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the texts by piece ids (``ids``) that decode to them (``restored``)."""
    pieces = segmentation.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    both = docs.withColumn("ids", segmentation.encoded(spark, pieces))
    same = segmentation.decoded(spark, pieces) == F.coalesce("text", F.lit(""))
    return both.withColumn("restored", same).drop("text")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", mask_personal_data),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
