"""Feature records exported as JSON lines, read back with a declared schema.

Each line is one JSON object with ``sentiment``, ``twitterid``, ``tweet``
and ``features``.  Lines that are not JSON objects, or whose fields have
the wrong JSON type, are set aside with their shard and line number
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.whole_json import is_json_object

RECORD_SCHEMA = (
    "sentiment long, twitterid long, tweet string, features array<int>, _corrupt string"
)
RECORD_COLUMNS = ("shard", "line_no", "split", "sentiment", "twitterid", "tweet", "features", "label")


def parse_feature_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``ok`` (parsed cleanly)."""
    parsed = F.from_json(
        F.col("line"),
        RECORD_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"},
    )
    # A one-element inline keeps filters on the parsed fields above the
    # parse, so each line is parsed once rather than once per use.
    rec = lines.select(
        "shard", "line_no", "line", F.inline(F.array(F.struct(parsed.alias("r"))))
    )
    ok = F.col("r").isNotNull() & F.col("r._corrupt").isNull() & is_json_object("line")
    return rec.select(
        "shard",
        "line_no",
        F.substring_index("shard", "/", 1).alias("split"),
        F.col("r.sentiment").alias("sentiment"),
        F.col("r.twitterid").alias("twitterid"),
        F.col("r.tweet").alias("tweet"),
        F.col("r.features").alias("features"),
        (F.col("r.sentiment") / F.lit(4.0)).alias("label"),
        ok.alias("ok"),
    )


def read_feature_shards(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted typed records and rejected ``(shard, line_no, line)``."""
    parsed = parse_feature_lines(lines)
    accepted = parsed.where("ok").select(*RECORD_COLUMNS)
    rejected = parsed.where(~F.col("ok")).select("shard", "line_no").join(
        lines.select("shard", "line_no", "line"), ["shard", "line_no"]
    )
    return accepted, rejected


def feature_length_problems(records: DataFrame, n: int = 100) -> DataFrame:
    """Records whose features are missing or not exactly ``n`` long."""
    size = F.when(F.col("features").isNotNull(), F.size("features"))
    return records.where(size.isNull() | (size != n)).select(
        "shard", "line_no", "twitterid", size.cast("int").alias("n_features")
    )


def check_feature_length(records: DataFrame, n: int = 100, strict: bool = False) -> DataFrame:
    """Report offending records, or in strict mode fail naming one."""
    problems = feature_length_problems(records, n)
    if strict:
        first = problems.limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(
                f"record {r.twitterid} ({r.shard}:{r.line_no}) has "
                f"{r.n_features} features, expected {n}"
            )
    return problems


def valid_records(records: DataFrame, n: int = 100) -> DataFrame:
    """Records with exactly ``n`` features."""
    return records.where(F.col("features").isNotNull() & (F.size("features") == n))
