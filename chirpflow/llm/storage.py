"""Shared-folder helpers of the corpus jobs.

Lineage is cut by writing a Parquet table under the session's shared folder
and reading it back, so a lost executor never repeats or renumbers work that
later steps rely on.
"""

from __future__ import annotations

import os

import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from chirpflow.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the stored rows."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a shared folder, from any task or the driver."""
    if "://" in path or path.startswith("file:"):
        if path.startswith("file:") and not path.startswith("file://"):
            path = "file://" + path[len("file:"):]
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)
