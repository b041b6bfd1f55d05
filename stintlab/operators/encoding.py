"""Feature encoding for model inputs: categorical label encoding and standard scaling."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from stintlab.functions.tires import is_dry
from stintlab.keys import DRIVER_KEYS
from stintlab.operators import ordering
from stintlab.operators.skew import salted_join

CATEGORICAL_COLUMNS = ("compound", "driver", "race")
CODES_SCHEMA = "feature string, value string, code int, laps bigint"
UNSEEN_CODE = 0


def build_category_codes(laps: DataFrame) -> DataFrame:
    """Return a sorted, 0-based `code` and a `laps` count for each `CATEGORICAL_COLUMNS` value.

    Driver and race cardinality grows with the data, so the codes are never collected.
    """
    counts = (
        laps.unpivot([], list(CATEGORICAL_COLUMNS), "feature", "value")
        .groupBy("feature", "value")
        .agg(count("*").alias("laps"))
    )
    numbered = ordering.with_ordered_scan(
        counts, ["feature"], ["value"], place=ordering.place()
    )
    return numbered.selectExpr("feature", "value", "int(place - 1) AS code", "laps")


def with_codes(df: DataFrame, codes: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add `<category>_code` for each of the `CATEGORICAL_COLUMNS`; unseen values get 0."""
    return _with_compound_code(_with_car_codes(df, codes, spread_by), codes)


def with_lap_codes(laps: DataFrame, codes: DataFrame) -> DataFrame:
    """Encode laps like `with_codes`, looking up each car once and shuffling laps only by car."""
    car_codes = _with_car_codes(
        laps.select(*DRIVER_KEYS, "race").distinct(), codes, DRIVER_KEYS
    )
    return _with_compound_code(laps, codes).join(car_codes.drop("race"), DRIVER_KEYS)


def _with_car_codes(
    df: DataFrame, codes: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    for feature in ("driver", "race"):
        df = salted_join(
            df,
            _select_category_codes(codes, feature),
            [feature],
            "left",
            spread_by=spread_by,
        )
    return df.fillna(UNSEEN_CODE, ["driver_code", "race_code"])


def _with_compound_code(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add `compound_code`. The models support only the three dry compounds; others get 0."""
    dry_codes = broadcast(_select_category_codes(codes, "compound").filter(is_dry()))
    return df.join(dry_codes, "compound", "left").fillna(UNSEEN_CODE, ["compound_code"])


def _select_category_codes(codes: DataFrame, feature: str) -> DataFrame:
    feature_codes = codes.filter(col("feature") == feature)
    return feature_codes.selectExpr(f"value AS {feature}", f"code AS {feature}_code")


class ScalerStats(NamedTuple):
    """A column's mean and population standard deviation."""

    mean: float
    deviation: float

    def apply(self, value: Column) -> Column:
        """Return the z-score of `value`, or 0 for a constant column."""
        return (value - self.mean) / self.deviation if self.deviation else lit(0.0)

    def undo(self, z_score: Column) -> Column:
        """Convert a z-score back to the original scale."""
        return z_score * self.deviation + self.mean


def fit_scaler_stats(
    df: DataFrame, columns: Sequence[str]
) -> Mapping[str, ScalerStats]:
    """Compute the `ScalerStats` of each column in a single pass over `df`."""
    # Detect constant columns by min and max, since merging partial moments adds rounding error.
    stats_row = df.selectExpr(
        *(f"""if(max({name}) > min({name}),
                   array(avg({name}), stddev_pop({name})),
                   array(coalesce(double(min({name})), 0D), 0D))""" for name in columns)
    ).first()
    return {name: ScalerStats(*stats) for name, stats in zip(columns, stats_row)}
