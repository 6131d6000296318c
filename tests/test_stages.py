"""The ml stages and the seeded shuffle."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from chirpflow.sources.lines import load_vocabulary
from chirpflow.training.estimator import TextClassifier, TweetFeaturizer


def test_featurizer_and_classifier_in_a_pipeline(spark, tmp_path):
    lines = [(0, "<pad>"), (1, "<unknown>"), (2, "good"), (3, "bad"), (4, "great"), (5, "awful")]
    vocab = load_vocabulary(spark.createDataFrame(lines, "line_no long, line string"))
    # Made-up labelled texts: the cue word decides the label.
    texts = [("good great day", 1.0), ("bad awful day", 0.0)] * 64
    df = spark.createDataFrame(
        [("train/x", i, t, y) for i, (t, y) in enumerate(texts)],
        "shard string, line_no long, tweet string, label double",
    )
    table = np.random.default_rng(0).normal(size=(6, 4)).astype(np.float32)
    pipeline = Pipeline(stages=[
        TweetFeaturizer(vocab, [""], length=8),
        TextClassifier(table, kind="dense", epochs=8, batchSize=16, learningRate=0.01, length=8),
    ])
    model = pipeline.fit(df)
    scored = model.transform(df).select("label", "probability").collect()
    accuracy = np.mean([(r.probability >= 0.5) == (r.label == 1.0) for r in scored])
    assert accuracy > 0.9
    model.save(str(tmp_path / "pipeline"))
    loaded = PipelineModel.load(str(tmp_path / "pipeline"))
    again = loaded.transform(df).select("label", "probability").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, scored))
    assert [s.uid for s in loaded.stages] == [s.uid for s in model.stages]
