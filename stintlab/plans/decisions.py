"""Jobs that apply pit strategy rules to race states and parse external advisor replies.

Duplicate states produce identical results, so deduplication runs on the few output columns
to avoid shuffling the nested state columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stintlab.operators import advisor, decisions, narration
from stintlab.sources.tables import Tables
from stintlab.sources.workspace import materialize, resolve_output_folder


def tire_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess tire condition for each race state, with low-fuel and overheating flags."""
    states = _read_states(spark, data_dir)
    return _select_added_columns(decisions.with_tire_condition(states), states)


def race_control_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether flags or a safety car reduce the cost of a pit stop in each race state."""
    states = _read_states(spark, data_dir)
    return _select_added_columns(
        decisions.with_race_control(states).drop("opportunity", "hazard"), states
    )


def pit_threshold_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged pit score to a binary decision, with a lower threshold for worn tires."""
    states = _read_states(spark, data_dir)
    return _select_added_columns(decisions.with_pit_call(states), states)


def competitor_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the main threat, undercut target and undercut risk among each state's rivals."""
    states = _read_states(spark, data_dir)
    return _select_added_columns(decisions.with_threats(states), states)


def strategy_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision per state from a weighted vote of pit score, tires, rivals and flags."""
    votes = decisions.with_decision(_read_states(spark, data_dir))
    return votes.select(
        "state_id", "pit_votes", "stay_votes", *decisions.VERDICT_COLUMNS
    ).distinct()


def explain_strategy_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each state's vote as text, covering deciding factors, risks and alternatives."""
    explanations = narration.render_vote_advice(
        decisions.with_decision(_read_states(spark, data_dir))
    )
    return explanations.select("state_id", "headline", "advice").distinct()


def advice_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric position, pit probability and pit lap from free-text advice."""
    signals = advisor.with_signals(_read_replies(spark, data_dir, "advice"))
    return signals.select("reply_id", "position", "pit_probability", "pit_lap")


def advisor_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each advisor reply's JSON decision, falling back to the state's vote if it is invalid.

    Writes invalid replies and their rejection reasons to `output_dir/unusable`.
    """
    parsed = materialize(
        advisor.parse_decisions(_read_replies(spark, data_dir, "decision"))
    )
    invalid_replies = parsed.filter("problem IS NOT NULL").select(
        "reply_id", "state_id", "problem"
    )
    folder = resolve_output_folder(spark, output_dir, "advisor_decisions")
    invalid_replies.write.parquet(f"{folder}/unusable", "overwrite")
    return advisor.apply_vote_fallback(parsed, strategy_votes(spark, data_dir))


def _read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("race_states")


def _read_replies(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return Tables(spark, data_dir).read("advisor_replies").filter(col("kind") == kind)


def _select_added_columns(enriched_states: DataFrame, states: DataFrame) -> DataFrame:
    return enriched_states.drop(
        *(name for name in states.columns if name != "state_id")
    ).distinct()
