"""The login attack model job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import model as MD
from .inputs import Reports


def login_attack_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every client address and day; trained on the tier labels of the same data."""
    features = MD.address_features(Reports(spark, data_dir).classified)
    features = features.checkpoint(eager=True)
    model = MD.fit_attack_model(features)
    return MD.score_addresses(model, features)
