"""Connected components of a large link table.

Alternates two local steps until nothing changes: every node hands its larger
neighbours to the smallest node it knows, then its smaller neighbours too.
What remains is one star per component around its smallest node.  Every step
is a grouped minimum and a join, so no component is ever gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.storage import written


def _larger_first(links: DataFrame) -> DataFrame:
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return links.where("a <> b").select(*pair).distinct()


def _hand_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _larger_first(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _hand_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _larger_first(moved.unionByName(least.select("a", F.col("least").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component (``node``, ``root``).

    ``links`` has the columns a and b; repeated links, both directions and
    links of a node to itself are fine.  A component's smallest node is left
    out, as are nodes without links to others.
    """
    current, before = written(_larger_first(links), "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        current = written(_hand_smaller(_hand_larger(current)), "links")
