"""Headered CSV files without an id column, numbered by their records' position.

A record's number is its place in the export, counted from 0 over all files
without their header lines.  Sorting all records to number them would be
wasteful, since files already have an order.  Instead every record first
notes its place within its split of a file as it is read; the records of
each split are counted, and the counts of all splits before are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.sources.session import tune


def _file_order() -> list:
    """Files by name, numbers within names by value, so that part-100000 follows part-99999."""
    digits = F.transform(F.regexp_extract_all("file", F.lit("([0-9]+)")), lambda d: d.try_cast("decimal(38,0)"))
    return [F.regexp_replace("file", "[0-9]+", "0"), digits, F.col("file"), F.col("start")]


def read_records(spark: SparkSession, source: str, staged: str, options: dict | None = None) -> DataFrame:
    """``row_id`` and every column of the file or folder ``source`` as text; an empty field is null.

    Reading may split files differently each time, so records are stored in
    the new folder ``staged`` with their place in the split; the result reads
    that folder, and the numbers do not depend on how the files were split.
    Lines without any character are no records.
    """
    reader = tune(spark).read.options(header="true", inferSchema="false", **(options or {}))
    raw = reader.csv(source)
    read = raw.select(
        F.struct(*[F.col(f"`{c}`") for c in raw.columns]).alias("record"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
    )
    read.write.parquet(f"{staged}/read")
    read = spark.read.parquet(f"{staged}/read")
    # One row per split; stored, so that its size decides whether it is broadcast.
    splits = read.groupBy("file", "start").agg(F.min("place").alias("first"), F.count("*").alias("records"))
    before = F.sum("records").over(Window.orderBy(*_file_order()).rowsBetween(Window.unboundedPreceding, -1))
    splits.select("file", "start", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift")).write.parquet(f"{staged}/splits")
    splits = spark.read.parquet(f"{staged}/splits")
    return read.join(splits, ["file", "start"]).select((F.col("place") + F.col("shift")).alias("row_id"), "record.*")
