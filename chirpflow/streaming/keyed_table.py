"""A table with one row for each key, merged batch by batch.

Rows lie in hash buckets of their key.  A batch rewrites only the buckets that
its keys fall into, in a folder of its own, and then writes a list of where
every bucket now lies.  Readers follow the newest complete list, so they see a
batch whole or not at all, and a batch that already has a list is done: merged
again after a restart, it changes nothing.  Replaced buckets stay on disk, for
readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.session import list_names, path_exists

BUCKETS = 64


class KeyedTable:
    """The table in a folder; ``key`` is one of the columns of ``schema``.

    ``buckets`` must stay the same for the life of the table.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, buckets: int = BUCKETS) -> None:
        self.spark, self.folder, self.schema, self.key, self.buckets = spark, folder, schema, key, buckets

    def _newest(self) -> tuple[int, str] | None:
        """Number and list of the last batch that was merged to the end."""
        names = list_names(self.spark, f"{self.folder}/lists")
        done = [n for n in names if path_exists(self.spark, f"{self.folder}/lists/{n}/_SUCCESS")]
        return max(((int(n.split("-")[0]), n) for n in done), default=None)

    def places(self) -> dict[int, str]:
        """Folder of each bucket after the last merged batch."""
        newest = self._newest()
        if newest is None:
            return {}
        return {r.bucket: r.place for r in self.spark.read.parquet(f"{self.folder}/lists/{newest[1]}").collect()}

    def _read(self, places: list[str]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.folder}/{p}" for p in places))

    def read(self) -> DataFrame:
        """All rows as of the newest merged batch."""
        return self._read(list(self.places().values()))

    def merge(self, batch: DataFrame, batch_id: int, latest_by: str | None = None) -> None:
        """Insert the batch's rows, replacing those with an equal key.

        Of rows that share a key within the batch, the one with the largest
        ``latest_by`` is kept.
        """
        newest = self._newest()
        if newest is not None and newest[0] >= batch_id:
            return
        columns = self.spark.createDataFrame([], self.schema).columns
        row = F.struct(*columns)
        one = F.coalesce(F.max_by(row, latest_by), F.first(row)) if latest_by else F.first(row)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        new = batch.groupBy(F.col(self.key).alias("_key")).agg(one.alias("_row")).select("_row.*").select("*", bucket).persist()
        places = self.places()
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        old = self._read([places[b] for b in touched if b in places]).select("*", bucket)
        name = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        folder = f"data/{name}"
        replaced = new.select(F.col(self.key).alias("_key"))
        merged = old.join(replaced, F.col(self.key).eqNullSafe(F.col("_key")), "left_anti").unionByName(new)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.folder}/{folder}")
        new.unpersist()
        places |= {b: f"{folder}/bucket={b}" for b in touched}
        listed = self.spark.createDataFrame(list(places.items()), "bucket int, place string").coalesce(1)
        listed.write.parquet(f"{self.folder}/lists/{name}")
