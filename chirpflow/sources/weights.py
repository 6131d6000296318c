"""Saved classifier weights: a table of tensor rows per model version.

A model is stored as rows ``(model, version, tensor, row_idx, vals)``,
one per row of each weight tensor, so weights travel as ordinary
DataFrames and Parquet files.  Loading one version for inference gathers
only that version's rows, which are bounded by the model's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WEIGHT_SCHEMA = "model string, version int, tensor string, row_idx int, vals array<float>"


def load_weights(weights: DataFrame, model: str, version: int) -> dict[str, np.ndarray]:
    """The tensors of one saved model version, each as a float32 matrix.

    The rows arrive as Arrow columns, so they take about twice the model's
    size.  Fails when the version is missing or a tensor lacks rows.
    """
    rows = (
        weights.where((F.col("model") == model) & (F.col("version") == version))
        .dropDuplicates(["tensor", "row_idx"])
        .orderBy("tensor", "row_idx")
        .select("tensor", "row_idx", "vals")
        .toArrow()
        .combine_chunks()
    )
    if not len(rows):
        raise ValueError(f"no weights for model {model} version {version}")
    out = {}
    tensors = rows.column("tensor").to_numpy()
    names, starts = np.unique(tensors, return_index=True)
    for name, start, end in zip(names, starts, [*starts[1:], len(tensors)]):
        part = rows.slice(start, end - start)
        if part.column("row_idx").to_numpy()[-1] != end - start - 1:
            raise ValueError(f"tensor {name} has missing rows")
        values = pa.concat_arrays([c.flatten() for c in part.column("vals").chunks])
        out[str(name)] = values.to_numpy(zero_copy_only=False).astype(np.float32).reshape(end - start, -1)
    return out


def arrays_to_weights(
    spark: SparkSession, arrays: dict[str, np.ndarray], model: str, version: int
) -> DataFrame:
    """Weight rows of a model held as NumPy arrays."""
    parts = []
    for name, arr in sorted(arrays.items()):
        mat = np.asarray(arr, dtype=np.float32)
        mat = mat.reshape(mat.shape[0], -1) if mat.ndim > 1 else mat.reshape(1, -1)
        n, width = mat.shape
        offsets = pa.array(np.arange(n + 1, dtype=np.int64) * width, pa.int64())
        parts.append(
            pa.table(
                {
                    "model": pa.array([model] * n),
                    "version": pa.array(np.full(n, version, np.int32)),
                    "tensor": pa.array([name] * n),
                    "row_idx": pa.array(np.arange(n, dtype=np.int32)),
                    "vals": pa.LargeListArray.from_arrays(offsets, pa.array(mat.ravel())),
                }
            )
        )
    return spark.createDataFrame(pa.concat_tables(parts), WEIGHT_SCHEMA)
