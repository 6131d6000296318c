"""The corpus pipeline as a whole; added rows are made up for the test."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from chirpflow.llm.quality import CUT, held_out_quality


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = held_out_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.where("quality is not null and predicted <> quality").count() <= 0.02 * found.count()
    assert found.where((F.col("score") >= CUT) != (F.col("predicted") == 1)).count() == 0


def test_stages_take_effect(spark, small_dir):
    source = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("ids_of", F.lit(1))
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy("item_id").first().text
    plain = source.where("lang = 'en'").join(
        spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1"), "doc_id", "left_semi"
    ).orderBy("doc_id").first().text
    added = [(9001, f"{plain} {item}"), (9002, "mail jane.roe@shop.example or +1 (212) 555-0142 now"), (9002, None), (None, None), (None, "")]
    rows = spark.createDataFrame(added, "doc_id long, text string")
    docs = source.unionByName(rows, allowMissingColumns=True)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).cache()
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= docs.count()
        docs = after
    assert docs.where("doc_id = 9001").count() == 0
    assert docs.where("text like '%@shop.example%' or text like '%555-0142%'").count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert last.where("not restored").count() == 0 and last.count() == docs.count()


def test_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0
