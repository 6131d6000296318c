"""Round trips through the written files."""

import tempfile
from chirpflow.sources.features import check_feature_length, read_feature_shards

# Made-up tweets with quotes, commas, newlines, edge spaces, empty and null text.
TEXTS = ['say "hi", ok', "two\nlines", "  edge  ", "", None, "tab\there", "\"\"", "a,b\r\nc", "\\N", "\\\\N", "x\\N"]


def test_feature_lines_parse_and_reject(spark):
    good = '{"features": [1, 2], "twitterid": 5, "sentiment": 2, "tweet": "caf\\u00e9"}'
    lines = [("train/a", 0, good), ("train/a", 1, '{"sentiment": 4, "twi'),
             ("dev/b", 0, '{"sentiment": "x", "twitterid": 1, "tweet": "", "features": []}'),
             ("eval/c", 0, "[1, 2]")]
    df = spark.createDataFrame(lines, "shard string, line_no long, line string")
    accepted, rejected = read_feature_shards(df)
    acc = accepted.collect()
    assert len(acc) == 1 and acc[0].tweet == "café" and acc[0].label == 0.5 and acc[0].split == "train"
    assert {(r.shard, r.line_no) for r in rejected.collect()} == {("train/a", 1), ("dev/b", 0), ("eval/c", 0)}
    problems = check_feature_length(accepted, n=100).collect()
    assert [(p.twitterid, p.n_features) for p in problems] == [(5, 2)]


def test_strict_length_check_names_the_record(spark):
    import pytest

    rows = [("train/a", 0, 7, [1] * 100), ("train/a", 1, 8, [1] * 99)]
    df = spark.createDataFrame(rows, "shard string, line_no long, twitterid long, features array<int>")
    with pytest.raises(ValueError, match="record 8"):
        check_feature_length(df, n=100, strict=True)
    assert check_feature_length(df.where("line_no = 0"), n=100, strict=True).count() == 0


def test_feature_export_round_trip_and_single_train_file(spark, small_dir, tmp_path):
    import os

    from chirpflow.plans.export import feature_export, labelled_features

    out = str(tmp_path / "features")
    back = feature_export(spark, small_dir, out_dir=out)
    train_files = [f for f in os.listdir(f"{out}/split=train") if f.endswith(".json")]
    assert len(train_files) == 1
    expected = labelled_features(spark, small_dir)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    lengths = {r[0] for r in back.where("features IS NOT NULL").selectExpr("size(features)").collect()}
    assert lengths == {100}
