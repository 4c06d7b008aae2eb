"""Readers for the input tables, binding columns by name with explicit types.

Spark binds an explicit CSV schema by position, so a file with reordered
columns would silently swap values.  Every reader here instead reads the
columns it finds and then selects them by name, casting each to its type;
a value that does not parse becomes null and is caught by validation.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.sources.session import tune
from cardwatch.schema import (
    CARD_TXN_SCHEMA,
    MESSAGE_SCHEMA,
    MODEL_RUN_SCHEMA,
    PREDICTION_SCHEMA,
    REQUEST_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


# A plain decimal number, as JSON and CSV files write it.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _as_type(c: Column, source: T.DataType, wanted: T.DataType) -> Column:
    """``c`` as ``wanted``, or null where it is no such value; numbers are never rounded to whole ones."""
    if source == wanted:
        return c
    if isinstance(wanted, T.NumericType) and isinstance(source, T.StringType):
        text = F.trim(c)
        whole = not isinstance(wanted, T.FractionalType)
        # Whole numbers may be too long for a double; other text, such as 1.0, goes through one.
        direct = F.when(text.rlike(NUMBER), text.try_cast(wanted))
        return F.coalesce(direct, _as_type(F.when(text.rlike(NUMBER), text.try_cast("double")), T.DoubleType(), wanted)) if whole else direct
    if isinstance(wanted, T.IntegralType) and isinstance(source, T.FractionalType):
        found = c.try_cast(wanted)
        return F.when(found == c, found)
    return c.try_cast(wanted)


def typed_columns(df: DataFrame, schema: T.StructType) -> list[Column]:
    """``schema``'s columns found in ``df`` by name, as their types.

    A value that is not of its column's type becomes null rather than failing
    the job.  A missing column raises.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    if missing := [f.name for f in schema.fields if f.name not in source]:
        raise ValueError(f"input lacks columns {missing}")
    return [_as_type(F.col(f"`{f.name}`"), source[f.name], f.dataType).alias(f.name) for f in schema.fields]


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with just ``schema``'s columns, see ``typed_columns``."""
    return df.select(*typed_columns(df, schema))


def read_card_txns(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Labelled transactions with ``row_id``, ``Time``, ``V1``..``V28``,
    ``Amount`` and ``Class``, bound by name.

    The ingest id column must be present; ``records.read_records`` reads and
    numbers files without one.
    """
    reader = tune(spark).read.format(fmt).options(**(options or {}))
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    return bind_by_name(reader.load(path), CARD_TXN_SCHEMA)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored message log in the layout a Kafka source delivers."""
    return bind_by_name(tune(spark).read.format(fmt).load(path), MESSAGE_SCHEMA)


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw scoring requests: ``request_id``, ``received_at``, ``body``."""
    return bind_by_name(tune(spark).read.format(fmt).load(path), REQUEST_SCHEMA)


def read_model_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored training-run records."""
    df = tune(spark).read.format(fmt).load(path)
    return df.select(*[F.col(f.name) for f in MODEL_RUN_SCHEMA.fields])


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty one if nothing is there yet."""
    reader = tune(spark).read.format(fmt)
    try:
        return (reader.schema(schema) if fmt in ("parquet", "json") else reader).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" or "DELTA_" in str(error) or "not a Delta table" in str(error):
            return spark.createDataFrame([], schema)
        raise


def read_stored_predictions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A predictions table read in the format it was written; a missing one means no predictions yet."""
    return bind_by_name(read_if_there(spark, path, PREDICTION_SCHEMA, fmt), PREDICTION_SCHEMA)
