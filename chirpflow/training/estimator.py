"""The classifiers and the featurizer as ``pyspark.ml`` stages.

``TweetFeaturizer`` turns raw text into fixed-length id lists;
``TextClassifier`` fits one of the five classifiers and returns a
``TextClassifierModel`` whose ``transform`` adds a ``probability`` column,
so both fit into an ``ml.Pipeline`` next to MLlib's own stages.  A fitted
pipeline can be saved and loaded in another session.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators.encode import featurize
from chirpflow.operators.scoring import score_records
from chirpflow.sources.weights import arrays_to_weights, load_weights
from chirpflow.training.trainer import TrainConfig, fit


class _Writer(MLWriter):
    """Writes a stage's params as MLlib does, and its tables beside them."""

    def __init__(self, stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        tables, extra = self.stage._saved_parts(self.sparkSession)
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, extraMetadata=extra)
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")


class _Reader(MLReader):
    def __init__(self, kind: type) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind._from_parts(self.sparkSession, path, metadata)
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class _Saved(MLWritable, MLReadable):
    """A stage that a pipeline can save and a new session can load."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class TweetFeaturizer(Transformer, HasInputCol, HasOutputCol, _Saved):
    """Clean, tokenize, encode and pad text into ``n`` vocabulary ids."""

    length = Param(Params._dummy(), "length", "number of ids per text", TypeConverters.toInt)

    def __init__(self, vocabulary: DataFrame, stop_words: list[str], inputCol: str = "tweet",
                 outputCol: str = "features", length: int = 100):
        super().__init__()
        self.vocabulary = vocabulary
        self.stop_words = list(stop_words)
        self._set(inputCol=inputCol, outputCol=outputCol, length=length)

    def _saved_parts(self, spark: SparkSession) -> tuple[dict[str, DataFrame], dict]:
        return {"vocabulary": self.vocabulary.select("token", "token_id")}, {"stop_words": self.stop_words}

    @classmethod
    def _from_parts(cls, spark: SparkSession, path: str, metadata: dict) -> TweetFeaturizer:
        return cls(spark.read.parquet(f"{path}/vocabulary"), metadata["stop_words"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return featurize(dataset, self.vocabulary, self.stop_words, self.getInputCol(),
                         self.getOutputCol(), self.getOrDefault(self.length))


class _ClassifierParams(Params):
    kind = Param(Params._dummy(), "kind", "cnn, dense, deep_cnn, bigru or bilstm", TypeConverters.toString)
    epochs = Param(Params._dummy(), "epochs", "passes over the training data", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "records per step", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam step size", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of order, dropout and weights", TypeConverters.toInt)
    length = Param(Params._dummy(), "length", "ids per record", TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "id list column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column in [0, 1]", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(kind="cnn", epochs=10, batchSize=1000, learningRate=0.0005, seed=12345,
                         length=100, featuresCol="features", labelCol="label")


class TextClassifier(Estimator, _ClassifierParams):
    """Fits a classifier; ``embedding`` is the starting vector table by id.

    The training frame needs ``shard`` and ``line_no`` (the batch order),
    the features column and the label column.  An optional validation frame
    is scored after every epoch for the history.
    """

    def __init__(self, embedding: np.ndarray, validation: DataFrame | None = None, **params):
        super().__init__()
        self.embedding = embedding
        self.validation = validation
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TextClassifierModel:
        g = self.getOrDefault
        train = dataset.withColumnRenamed(g(self.featuresCol), "features").withColumnRenamed(
            g(self.labelCol), "label")
        dev = self.validation if self.validation is not None else train.limit(0)
        config = TrainConfig(kind=g(self.kind), epochs=g(self.epochs), batch_size=g(self.batchSize),
                             learning_rate=g(self.learningRate), seed=g(self.seed), length=g(self.length))
        result = fit(dataset.sparkSession, train, dev, self.embedding, config)
        model = TextClassifierModel(result.params, result.history)
        model._set(kind=g(self.kind), featuresCol=g(self.featuresCol))
        return model


class TextClassifierModel(Model, _ClassifierParams, _Saved):
    """A fitted classifier; ``transform`` adds ``probability`` (dropout off)."""

    def __init__(self, params: dict, history: list | None = None):
        super().__init__()
        self.weights = params
        self.history = history or []

    def _saved_parts(self, spark: SparkSession) -> tuple[dict[str, DataFrame], dict]:
        shapes = {name: list(np.shape(value)) for name, value in self.weights.items()}
        weights = arrays_to_weights(spark, self.weights, self.getOrDefault(self.kind), 1)
        return {"weights": weights}, {"shapes": shapes, "history": self.history}

    @classmethod
    def _from_parts(cls, spark: SparkSession, path: str, metadata: dict) -> TextClassifierModel:
        kind = metadata["paramMap"].get("kind", metadata["defaultParamMap"]["kind"])
        arrays = load_weights(spark.read.parquet(f"{path}/weights"), kind, 1)
        return cls({n: arrays[n].reshape(shape) for n, shape in metadata["shapes"].items()}, metadata["history"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        return score_records(dataset, g(self.kind), self.weights, g(self.featuresCol))
