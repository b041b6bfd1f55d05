"""Common interface and loader for lap-time forecasters."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from stintlab.models.lap_forecaster import LapForecaster
from stintlab.models.sequence_forecaster import SequenceForecaster
from stintlab.sources.workspace import matching_paths


class Forecaster(Protocol):
    """A model with a lookback of `length` laps. Requests must include temperatures and `codes`."""

    length: int
    codes: DataFrame

    def transform(self, sequences: DataFrame) -> DataFrame:
        """Add `predicted_s`, the predicted time of the lap following each row's `steps`."""

    def with_next_lap(self, requests: DataFrame) -> DataFrame:
        """Add `predicted_s` for `current_lap` and `tire_age`; null if `history` is too short."""

    def with_stint(self, requests: DataFrame) -> DataFrame:
        """Add the `times` of `horizon` laps on new tires, from `current_lap` and `baseline_s`."""

    def base_and_push_laps(self, requests: DataFrame) -> DataFrame:
        """Forecast every lap of each request's stint from `last_lap_s` and from a faster lap."""


def load_forecaster(spark: SparkSession, folder: str) -> Forecaster:
    """Load the forecaster saved in `folder`. Raise ValueError unless there is exactly one."""
    model_classes = LapForecaster, SequenceForecaster
    matches = [
        cls
        for cls in model_classes
        if matching_paths(spark, f"{folder}/{cls.DESCRIPTION}")
    ]
    if len(matches) != 1:
        raise ValueError(
            f"{folder} holds {len(matches)} saved forecasters instead of one"
        )
    return matches[0].load(spark, folder)
