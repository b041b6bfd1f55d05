"""Jobs that describe and compare driving styles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stintlab.keys import DRIVER_KEYS
from stintlab.operators import styles
from stintlab.plans import inputs
from stintlab.sources.tables import Tables
from stintlab.sources.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)


def style_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's pace, consistency, tire wear, stint length and new-tire pace."""
    return _cast_decimals_to_double(
        styles.compute_style_metrics(_read_racing_laps(spark, data_dir))
    )


def style_vs_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify drivers as aggressive, conservative or balanced relative to the session average."""
    return styles.compare_styles_to_field(_read_racing_laps(spark, data_dir))


def style_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard style labels for each head-to-head request."""
    requests = inputs.read_view_requests(Tables(spark, data_dir), "compare")
    labeled_pairs = styles.label_pairs(
        requests, styles.compute_style_metrics(_read_racing_laps(spark, data_dir))
    )
    return _cast_decimals_to_double(labeled_pairs).drop("driver", "other_driver")


def driving_style_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each driver's time gain or loss against the session's lowest-wear rival.

    The comparisons are also exported as JSON lines to `output_dir/comparisons`.
    """
    metrics = materialize(
        styles.compute_style_metrics(_read_racing_laps(spark, data_dir))
    )
    report = styles.compare_with_baseline(styles.with_lowest_wear_rival(metrics))
    output_path = resolve_output_folder(spark, output_dir, "driving_style_report")
    return overwrite_table(
        _cast_decimals_to_double(report), f"{output_path}/comparisons", "json"
    )


def style_vs_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the full style comparison and its interpretation for each head-to-head request.

    If a request has no `other_driver`, the session's lowest-wear rival is the baseline. Comparisons
    are also exported as JSON lines to `output_dir/comparisons`, with both drivers' metrics.
    """
    requests = inputs.read_view_requests(Tables(spark, data_dir), "compare")
    metrics = materialize(
        styles.compute_style_metrics(_read_racing_laps(spark, data_dir))
    )
    comparisons = _cast_decimals_to_double(
        styles.compare_requested_drivers(requests, metrics)
    )
    output_path = resolve_output_folder(spark, output_dir, "style_vs_baseline")
    return overwrite_table(comparisons, f"{output_path}/comparisons", "json").drop(
        *DRIVER_KEYS, "own", "other"
    )


def _read_racing_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).racing_laps(*inputs.TIRE_COLUMNS)


def _cast_decimals_to_double(df: DataFrame) -> DataFrame:
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
