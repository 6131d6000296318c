"""Feature export: split the corpus, featurize every tweet, write JSON lines.

One job replaces a script per split: rows are split once, featurized once
and written with one folder per split.  The train split can be written as
a single file: its rows are routed to one partition by the write's
partitioning expression, while dev and eval rows spread over the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators.encode import featurize
from chirpflow.operators.split import SPLITS
from chirpflow.plans.corpus import split_rows, stop_words, vocabulary
from chirpflow.session import matches_any, new_output_dir, path_exists, spread_for_cpu
from chirpflow.sources.corpus import stream_corpus_csv
from chirpflow.sources.lines import DEFAULT_CAP, special_ids

EXPORT_SCHEMA = (
    "sentiment long, twitterid long, tweet string, features array<int>, split string"
)
# (source name, source type, target name, target type) of the catalog's corpus tables.
CATALOG_MAPPING = (
    ("sentiment", "bigint", "sentiment", "bigint"),
    ("twitterid", "bigint", "twitterid", "bigint"),
    ("tweet", "string", "tweet", "string"),
)
EXPORT_COLUMNS = ("sentiment", "twitterid", "tweet", "split", "features")


def labelled_features(
    spark: SparkSession, data_dir: str, seed: int = 0, n: int = 100, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Labelled rows with their split and ``n`` vocabulary ids each."""
    vocab = vocabulary(spark, data_dir, cap)
    rows = spread_for_cpu(split_rows(spark, data_dir, seed))
    out = featurize(rows, vocab, stop_words(spark, data_dir), "tweet", "features", n)
    return out.select(*EXPORT_COLUMNS)


def write_feature_records(
    df: DataFrame, path: str, single_train_file: bool = True, partitions: int | None = None
) -> None:
    """Write JSON lines under ``split=<name>`` folders.

    With ``single_train_file`` all train rows go to one task and so one
    file; the other splits keep ``partitions`` tasks.
    """
    partitions = partitions or df.sparkSession.sparkContext.defaultParallelism
    if single_train_file:
        route = F.when(F.col("split") == "train", F.lit(-1)).otherwise(
            F.pmod(F.xxhash64("twitterid", "tweet"), F.lit(max(partitions - 1, 1)))
        )
        df = df.repartition(partitions, route)
    df.write.partitionBy("split").mode("errorifexists").json(path)


def read_feature_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exported feature records back with the declared schema."""
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .option("basePath", path)
        .json(path)
        .select(*EXPORT_COLUMNS)
    )


def feature_export(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    n: int = 100,
    out_dir: str | None = None,
    single_train_file: bool = True,
) -> DataFrame:
    """Split, featurize and write; returns the records as read back.

    Fails before writing when the vocabulary lacks ``<pad>`` or
    ``<unknown>``.
    """
    special_ids(vocabulary(spark, data_dir, DEFAULT_CAP))
    out_dir = out_dir or new_output_dir(spark, "features")
    records = labelled_features(spark, data_dir, seed, n)
    write_feature_records(records, out_dir, single_train_file)
    return read_feature_records(spark, out_dir)


INCREMENTAL_SCHEMA = "sentiment long, twitterid long, tweet string, features array<int>"


def export_new_files(
    spark: SparkSession,
    data_dir: str,
    input_dir: str,
    out_dir: str,
    n: int = 100,
    cap: int = DEFAULT_CAP,
    max_files_per_batch: int | None = None,
) -> None:
    """Featurize corpus CSV files not seen by an earlier run; append JSON.

    ``input_dir`` names the files of one split.  The stream's checkpoint
    under ``out_dir`` remembers which were processed.  Each micro-batch is
    written to its own folder, replaced whole if the batch is replayed after
    a stop, so no row is written twice or skipped.
    """
    vocab = vocabulary(spark, data_dir, cap)
    special_ids(vocab)
    words = stop_words(spark, data_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = featurize(batch, vocab, words, "tweet", "features", n)
        out.select("sentiment", "twitterid", "tweet", "features").write.mode("overwrite").json(
            f"{out_dir}/records/batch={batch_id:012d}"
        )

    query = (
        stream_corpus_csv(spark, input_dir, max_files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def export_new_split_files(spark: SparkSession, data_dir: str, input_dir: str, out_dir: str) -> None:
    """Export what is new in each ``split=<name>`` folder below ``input_dir``.

    Every split keeps a checkpoint of its own.  ``input_dir`` may be a
    pattern; a split without any file yet is passed over.
    """
    for split in SPLITS:
        files = f"{input_dir}/split={split}"
        if matches_any(spark, files):
            export_new_files(spark, data_dir, files, f"{out_dir}/{split}")


def read_incremental_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of every split exported so far."""
    found = [f"{out_dir}/{s}/records" for s in SPLITS if path_exists(spark, f"{out_dir}/{s}/records")]
    if not found:
        return spark.createDataFrame([], INCREMENTAL_SCHEMA)
    folders = [f"{path}/batch=*" for path in found]
    return spark.read.schema(INCREMENTAL_SCHEMA).json(folders)


def featurize_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    database: str,
    tables: Sequence[str] = SPLITS,
    mapping: Sequence[tuple[str, str, str, str]] = CATALOG_MAPPING,
    out_dir: str | None = None,
    n: int = 100,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Featurize corpus tables of the catalog; one folder of JSON lines each.

    ``mapping`` holds (source name, source type, target name, target type) of
    the columns to keep, and must give a ``tweet``.  A value that does not fit
    its types becomes null.  A missing table or column fails the job before
    anything is written.  Vocabulary and stop words come from ``data_dir``.
    """
    vocab, words = vocabulary(spark, data_dir, cap), stop_words(spark, data_dir)
    special_ids(vocab)
    sources = {}
    for table in tables:
        name = f"`{database}`.`{table}`"
        if not spark.catalog.tableExists(name):
            raise ValueError(f"table {name} does not exist")
        source = spark.table(name)
        missing = [m[0] for m in mapping if m[0] not in source.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {', '.join(missing)}")
        sources[table] = source.select(
            *[F.col(f"`{src}`").try_cast(typ).try_cast(to).alias(new) for src, typ, new, to in mapping]
        )
    out_dir = out_dir or new_output_dir(spark, "catalog-features")
    for table, rows in sources.items():
        records = featurize(spread_for_cpu(rows), vocab, words, "tweet", "features", n)
        records.write.mode("errorifexists").json(f"{out_dir}/split={table}")
    columns = [f"`{new}` {to}" for _, _, new, to in mapping]
    schema = ", ".join([*columns, "features array<int>", "split string"])
    names = [new for _, _, new, _ in mapping]
    return spark.read.schema(schema).json(out_dir).select("split", *names, "features")
