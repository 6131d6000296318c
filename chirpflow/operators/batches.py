"""Mini-batches and per-epoch batch order for training and evaluation.

Records are ranked exactly in a stated order (shard, then line) and cut
into consecutive batches of a fixed size.  Training drops the short last
batch; evaluation keeps every record.  Each training epoch visits whole
batches in a seeded pseudo-random order; evaluation visits them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.ranking import with_global_rank


def split_counts(records: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Rows per split, batches a trainer reports (ceil) and full batches."""
    counts = records.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "split",
        "rows",
        F.ceil(F.col("rows") / F.lit(batch_size)).cast("long").alias("batches_reported"),
        F.floor(F.col("rows") / F.lit(batch_size)).cast("long").alias("full_batches"),
    )


def assign_batches(
    records: DataFrame,
    batch_size: int = 1000,
    drop_remainder: bool = True,
    order=("shard", "line_no"),
) -> DataFrame:
    """Add ``batch_id`` and ``row_in_batch`` from the exact rank in ``order``."""
    ranked = with_global_rank(records, list(order), "_rank")
    out = ranked.withColumn("batch_id", F.floor(F.col("_rank") / F.lit(batch_size)).cast("long"))
    out = out.withColumn("row_in_batch", F.pmod(F.col("_rank"), F.lit(batch_size)).cast("int"))
    if drop_remainder:
        full = (ranked.count()) // batch_size
        out = out.where(F.col("batch_id") < F.lit(full))
    return out.drop("_rank")


def epoch_order(batch_ids: DataFrame, epochs: int = 10, seed: int = 12345, shuffle: bool = True) -> DataFrame:
    """``(epoch, step, batch_id)`` for epochs ``1..epochs``.

    With ``shuffle`` each epoch is a seeded permutation of whole batches,
    fresh per epoch; otherwise ``step`` equals ``batch_id``.
    """
    per_epoch = batch_ids.select(
        "batch_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    )
    if not shuffle:
        return per_epoch.select(
            F.col("epoch").cast("int"), F.col("batch_id").alias("step"), "batch_id"
        )
    key = F.xxhash64(F.lit(seed), F.col("epoch"), F.col("batch_id"))
    ranked = with_global_rank(per_epoch.withColumn("_key", key), ["epoch", "_key", "batch_id"], "_rank")
    count = batch_ids.count()
    return ranked.select(
        F.col("epoch").cast("int"),
        (F.col("_rank") - (F.col("epoch") - 1) * F.lit(count)).cast("long").alias("step"),
        "batch_id",
    )
