"""Sums over all rows of long number arrays, one per row, without moving the arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(df: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], width: int) -> np.ndarray:
    """Sum of ``width`` numbers over all rows of ``df``.

    ``add`` adds the numbers of a record batch to an array.  Each task sends
    its own sums, at most ``width`` rows, and Spark adds them up by position.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=np.int64)
        for batch in batches:
            add(total, batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], names=["at", "n"])

    rows = df.mapInArrow(scan, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(width, dtype=np.int64)
    out[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out
