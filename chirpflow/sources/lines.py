"""Readers for line-numbered word files: vocabulary, stop words, vectors.

The files arrive as tables of ``(line_no, line)``; raw text files can be
turned into that shape with :func:`number_text_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import patterns as P
from chirpflow.functions.text import trim_space

PAD = "<pad>"
UNKNOWN = "<unknown>"
DEFAULT_CAP = 2_000_000
SERVING_CAP = 10_000


def number_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as ``(line_no, line)``, numbering lines from zero."""
    rdd = spark.read.text(path).rdd.zipWithIndex()
    return rdd.map(lambda r: (r[1], r[0][0])).toDF("line_no long, line string")


def load_vocabulary(lines: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Vocabulary ``(token, token_id)`` from the first ``cap`` lines.

    Lines are trimmed of Unicode whitespace; case and inner characters are
    kept.  A token's id is the first line that carries it, so a larger cap
    never changes an id already present.
    """
    return (
        lines.where(F.col("line_no") < F.lit(cap))
        .select(trim_space("line").alias("token"), F.col("line_no"))
        .groupBy("token")
        .agg(F.min("line_no").cast("int").alias("token_id"))
    )


def special_ids(vocab: DataFrame) -> tuple[int, int]:
    """The ids of ``<pad>`` and ``<unknown>``; fails when either is missing."""
    rows = vocab.where(F.col("token").isin(PAD, UNKNOWN)).collect()
    found = {r.token: r.token_id for r in rows}
    missing = [t for t in (PAD, UNKNOWN) if t not in found]
    if missing:
        raise ValueError(f"vocabulary lacks {', '.join(missing)}")
    return found[PAD], found[UNKNOWN]


def load_stop_words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Stop words ``(word)``: distinct trimmed lines, case kept.

    A blank line gives the empty word, which makes cleaning drop empty
    pieces; ``keep_empty=False`` leaves it out.
    """
    words = lines.select(trim_space("line").alias("word")).distinct()
    if not keep_empty:
        words = words.where(F.col("word") != "")
    return words


def stop_word_list(words: DataFrame, max_words: int = 100_000) -> list[str]:
    """The stop words as a Python list, for use as a literal set.

    Stop lists are small word lists; the bound guards against being handed
    a corpus by mistake.
    """
    rows = words.limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise ValueError(f"stop list has more than {max_words} words")
    return sorted(r.word for r in rows)


_NUMBER = r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)"
#: Numbers with one space between them.
_NUMBERS = f"(?i)^(?:{_NUMBER} )*+{_NUMBER}$"


def parse_vector_lines(lines: DataFrame, dim: int = 25) -> DataFrame:
    """Parse ``token v1 ... vd`` lines into token, width, vector and outcome.

    Returns every line with ``line_no``, ``token``, ``width`` (number of
    values), ``vector`` (float values, null unless accepted) and ``reason``
    (null when accepted, else ``wrong_width`` or ``bad_number``).
    """
    pieces = F.split(trim_space("line"), f"{P.SPACE}+", -1)
    # As a row of its own the split line is not computed again for each use.
    split = lines.select("line_no", F.explode_outer(F.array(pieces)).alias("_pieces"))
    parsed = split.select(
        "line_no",
        F.element_at("_pieces", 1).alias("token"),
        F.slice("_pieces", 2, 1 << 30).alias("_values"),
    ).withColumn("width", F.size("_values"))
    # One pattern for all values of a line: a call for each value takes many times as long.
    joined = F.array_join("_values", " ")
    reason = (
        F.when(F.col("width") != dim, F.lit("wrong_width"))
        .when(~joined.rlike(_NUMBERS), F.lit("bad_number"))
    )
    # The cast knows "nan" only without a sign.
    vector = F.split(F.regexp_replace(joined, "(?i)[+-]nan", "nan"), " ").try_cast("array<float>")
    return (
        parsed.withColumn("reason", reason)
        .withColumn("vector", F.when(F.col("reason").isNull(), vector))
        .drop("_values")
    )


def load_word_vectors(lines: DataFrame, dim: int = 25) -> tuple[DataFrame, DataFrame]:
    """Accepted ``(line_no, token, vector)`` rows and rejected lines with reason."""
    parsed = parse_vector_lines(lines, dim)
    accepted = parsed.where(F.col("reason").isNull()).select("line_no", "token", "vector")
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_no", "token", "reason")
    return accepted, rejected
