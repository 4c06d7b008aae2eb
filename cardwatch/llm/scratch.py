"""Tables and folders that operators share between their steps.

Steps that are costly or that write files run once: their rows go to a
Parquet table in the cluster's shared folder and later steps read that
table, so a lost executor never causes them to run again.
"""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.store import new_folder

#: Characters that separate words and lines, as code points 9-13 and 32.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def written(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the stored table."""
    spark = df.sparkSession
    path = new_folder(spark, kind)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a shared folder, for tasks that write their own formats."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)
