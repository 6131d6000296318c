"""Exact global ranks without a one-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted by Spark's global
sort, which samples the keys and so spreads hot keys across tasks; each
row's rank is then the number of rows in earlier partitions plus its place
in its own partition.  Partition counts (one number per partition) are
collected and joined back from a small local table, which keeps shuffles
out of the returned plan.  The sorted, numbered rows are checkpointed to
the shared folder once, so the counts and the rows see the same
partitions even when adaptive execution would coalesce them differently,
and a lost executor cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_rank(
    df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Add the zero-based rank of each row in ``order``.

    ``order`` must be a total order (unique per row), so that a recomputed
    partition after a lost executor gets the same ranks.
    """
    tagged = _sorted_parts(df, order)
    offsets = _part_offsets(tagged, F.count(F.lit(1)))
    low_bits = F.col("_rank_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), "_rank_part")
        .withColumn(rank_col, F.col("_rank_offset") + low_bits)
        .drop("_rank_id", "_rank_part", "_rank_offset")
    )


def with_total_before(
    df: DataFrame, order: Sequence[Column | str], value_col: str, total_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` (whole numbers) over all rows earlier in ``order``.

    As for ranks, ``order`` must be unique per row.
    """
    tagged = _sorted_parts(df, order)
    offsets = _part_offsets(tagged, F.sum(value_col))
    earlier = Window.partitionBy("_rank_part").orderBy("_rank_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("_inside", F.coalesce(F.sum(value_col).over(earlier), F.lit(0)))
        .join(F.broadcast(offsets), "_rank_part")
        .withColumn(total_col, F.col("_rank_offset") + F.col("_inside"))
        .drop("_rank_id", "_rank_part", "_rank_offset", "_inside")
    )


def _sorted_parts(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The rows in order, with the partition and place that each has."""
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    shared_dir(df.sparkSession)
    return (
        df.orderBy(*order)
        .withColumn("_rank_id", F.monotonically_increasing_id())
        .withColumn("_rank_part", F.shiftright("_rank_id", _ROW_BITS))
        .checkpoint(eager=True)
    )


def _part_offsets(tagged: DataFrame, total: Column) -> DataFrame:
    """Sum of ``total`` over the partitions before each one.

    One number per partition is collected: a list bounded by their count.
    """
    counts = sorted((r["_rank_part"], r["n"]) for r in tagged.groupBy("_rank_part").agg(total.alias("n")).collect())
    rows, running = [], 0
    for part, n in counts:
        rows.append((part, running))
        running += n or 0
    return tagged.sparkSession.createDataFrame(rows, "_rank_part long, _rank_offset long")
