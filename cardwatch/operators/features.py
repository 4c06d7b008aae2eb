"""Projections to the model's feature layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.schema import FEATURES, LABEL


def feature_projection(scaled: DataFrame, label: str = LABEL) -> DataFrame:
    """``row_id``, the 30 features in model order, then the label.

    Raw Amount and Time are dropped; the input must carry the scaled
    columns (see ``scaling.standardize``).
    """
    return scaled.select("row_id", *FEATURES, label)


def feature_array(columns: list[str] = FEATURES) -> Column:
    """The features packed into one ordered ``array<double>``; nulls kept."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_features(scaled: DataFrame, label: str = LABEL) -> DataFrame:
    """``row_id``, ``features`` (30 doubles in model order) and the label."""
    return scaled.select("row_id", feature_array().alias("features"), label)
