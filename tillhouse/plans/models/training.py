"""Shared helpers for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_now
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.warehouse import Warehouse


def build_model_path(warehouse: Warehouse, model_name: str) -> str:
    """Return a timestamped model path, so earlier versions are kept and sort chronologically."""
    return f"{warehouse.home()}/models/{model_name}/{utc_now():%Y%m%dT%H%M%S.%f}"


def build_placeholder_examples(
    spark: SparkSession, num_features: int, labels: Sequence[float]
) -> DataFrame:
    """Build one example per label with all-zero `inputs`.

    Used only as a fallback when the real data cannot be fitted, such as in a new warehouse
    with no examples or only one class. Training on these examples gives a neutral model.
    """
    rows = ({"inputs": [0.0] * num_features, "label": label} for label in labels)
    return create_literal_df(spark, rows, "inputs array<double>, label double")
