"""Parse the logged replies of an external text advisor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from stintlab.functions import signals, strict_json
from stintlab.operators.decisions import VERDICT_COLUMNS
from stintlab.operators.skew import salted_join

DECISION_SCHEMA = f"""
    decision variant, confidence variant, reasoning variant, target_tire variant,
    laps_to_wait variant, {strict_json.BROKEN} string"""


def with_signals(replies: DataFrame) -> DataFrame:
    """Add `position`, `pit_probability` and `pit_lap`, extracted from each reply's `body`."""
    return replies.withColumns(
        {
            "position": signals.extract_position("body"),
            "pit_probability": signals.extract_probability("body"),
            "pit_lap": signals.extract_lap("body"),
        }
    )


def parse_decisions(replies: DataFrame) -> DataFrame:
    """Parse the verdict from each JSON reply, recording any validation error in `problem`."""
    parsed = replies.withColumn(
        "reply", strict_json.parse(col("body"), DECISION_SCHEMA)
    )
    reply = col("reply")
    decision = strict_json.string_of(reply.decision)
    confidence = strict_json.number_of(reply.confidence)
    validation_error = (
        when(
            reply.isNull() | reply[strict_json.BROKEN].isNotNull(),
            "not one JSON object",
        )
        .when(decision.isNull(), "decision is not a string")
        .when(confidence.isNull(), "confidence is not a number")
        .when(
            strict_json.string_of(reply.reasoning).isNull(), "reasoning is not a string"
        )
    )
    return parsed.select(
        "reply_id",
        "state_id",
        validation_error.alias("problem"),
        decision.alias("decision"),
        strict_json.string_of(reply.target_tire).alias("target_tire"),
        strict_json.int_of(reply.laps_to_wait).alias("laps_to_wait"),
        confidence.alias("confidence"),
    )


def apply_vote_fallback(parsed: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each reply's verdict, falling back to its state's rule-based vote if it is invalid.

    `votes` must have one row per state. Replies without a matching state are dropped.
    """
    fallbacks = votes.select("state_id", struct(*VERDICT_COLUMNS).alias("vote"))
    return salted_join(
        parsed, fallbacks, ["state_id"], spread_by=["reply_id"], salts=2
    ).selectExpr(
        "reply_id",
        "state_id",
        "if(problem IS NULL, 'advisor', 'rule_based') AS method",
        *(
            f"if(problem IS NULL, {name}, vote.{name}) AS {name}"
            for name in VERDICT_COLUMNS
        ),
    )
