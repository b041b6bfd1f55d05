"""Exact regression and classification metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from stintlab.operators import ordering
from stintlab.operators.distributions import exact_quantiles

ERROR_QUANTILES = {"median_ae": 0.5, "p90_ae": 0.9}


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add `error_s` (`predicted_s` minus `actual_s`), `abs_error_s` and the signed `error_pct`."""
    # Round to nanoseconds so that equal errors on different lap times compare equal as doubles.
    error = rint((col("predicted_s") - col("actual_s")) * 1e9) / 1e9
    return predictions.withColumns(
        {
            "error_s": error,
            "abs_error_s": F.abs(error),
            "error_pct": try_divide(100 * error, col("actual_s")),
        }
    )


def compute_regression_metrics(
    errors: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute count, MAE, MSE, RMSE, R2, MAPE and error quantiles per `with_errors` group."""
    mse = avg(col("error_s") * col("error_s"))
    has_variance = F.max("actual_s") > F.min("actual_s")
    aggregates = errors.groupBy(*group_cols).agg(
        count("error_s").alias("predictions"),
        avg("abs_error_s").alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        when(has_variance, 1 - try_divide(mse, var_pop("actual_s"))).alias("r2"),
        avg(F.abs("error_pct")).alias("mape"),
    )
    quantiles = exact_quantiles(errors, group_cols, "abs_error_s", ERROR_QUANTILES)
    return aggregates.join(quantiles, list(group_cols), "left")


def compute_classification_metrics(
    scored: DataFrame, score_col: str, threshold: float = 0.5
) -> DataFrame:
    """Compute precision, recall and F1 for the scopes 'pit', 'stay', 'macro' and 'weighted'.

    The label is `should_pit`, and a `score_col` value above `threshold` predicts a stop. Every
    row includes the accuracy and the confusion matrix counts. Division by zero yields 0.
    """
    actual_pit = col("should_pit") == 1
    predicted_pit = col(score_col) > threshold
    confusion_counts = scored.agg(
        count_if(actual_pit & predicted_pit).alias("tp"),
        count_if(~actual_pit & predicted_pit).alias("fp"),
        count_if(actual_pit & ~predicted_pit).alias("fn"),
        count_if(~actual_pit & ~predicted_pit).alias("tn"),
    )

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    def weighted_avg(pit_metric: str, stay_metric: str) -> str:
        return f"pit_weight * {pit_metric} + stay_weight * {stay_metric}"

    # Each scope is a weighted average of the two classes.
    total = "tp + fp + fn + tn"
    scopes = f"""stack(4,
        'pit', tp + fn, 1D, 0D,
        'stay', tn + fp, 0D, 1D,
        'macro', {total}, 0.5D, 0.5D,
        'weighted', {total}, {safe_divide("tp + fn", total)}, {safe_divide("tn + fp", total)}
    ) AS (scope, support, pit_weight, stay_weight)"""
    return confusion_counts.selectExpr("*", scopes).selectExpr(
        "scope",
        "support",
        weighted_avg(safe_divide("tp", "tp + fp"), safe_divide("tn", "tn + fn"))
        + " AS precision",
        weighted_avg(safe_divide("tp", "tp + fn"), safe_divide("tn", "tn + fp"))
        + " AS recall",
        weighted_avg(
            safe_divide("2 * tp", "2 * tp + fp + fn"),
            safe_divide("2 * tn", "2 * tn + fp + fn"),
        )
        + " AS f1",
        safe_divide("tp + tn", total) + " AS accuracy",
        *confusion_counts.columns,
    )


def count_labels_by_score(scored: DataFrame, score_col: str) -> DataFrame:
    """Count the `positives` and `negatives` of `should_pit` per distinct score (`threshold`)."""
    return scored.groupBy(col(score_col).alias("threshold")).agg(
        count_if(col("should_pit") == 1).alias("positives"),
        count_if(col("should_pit") == 0).alias("negatives"),
    )


def compute_curve_points(label_counts: DataFrame) -> DataFrame:
    """Compute ROC and precision-recall points from `count_labels_by_score`, highest score first.

    `roc_strip` and `pr_strip` are the trapezoid areas between each point and the previous one.
    The previous point is derived from the row's own counts, so no `lag` is needed.
    """
    cumulative_counts = ordering.with_ordered_scan(
        label_counts,
        [],
        [-col("threshold")],
        point=ordering.place(),
        tp_before=ordering.exclusive_cumsum("positives"),
        fp_before=ordering.exclusive_cumsum("negatives"),
        all_positives=ordering.total("positives"),
        all_negatives=ordering.total("negatives"),
    )
    return cumulative_counts.selectExpr(
        "point",
        "threshold",
        "tp_before + positives AS tp",
        "fp_before + negatives AS fp",
        "try_divide(tp, all_positives) AS recall",
        "try_divide(fp, all_negatives) AS false_positive_rate",
        "try_divide(tp, tp + fp) AS precision",
        """try_divide(negatives, all_negatives)
           * try_divide(tp + tp_before, 2 * all_positives) AS roc_strip""",
        """try_divide(positives, all_positives)
           * (precision + coalesce(try_divide(tp_before, tp_before + fp_before), 1)) / 2
           AS pr_strip""",
    )


def compute_auc(points: DataFrame) -> DataFrame:
    """Return one row with `roc_auc` and `pr_auc` from the output of `compute_curve_points`."""
    return points.agg(
        *(
            when(count(area_col) > 0, least(F.sum(area_col), lit(1.0))).alias(auc_col)
            for auc_col, area_col in (("roc_auc", "roc_strip"), ("pr_auc", "pr_strip"))
        )
    )
