"""Advice text rendered from evidence columns using fixed templates.

Every value in a text comes from its row, so the output is deterministic. Each function adds a
short `headline` and the full `advice`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    translate,
    when,
)

from stintlab.functions.numbers import as_column, holds, nan_to_null
from stintlab.functions.pit_wall import UNDERCUT_WITHIN_LAPS, build_vote_rules
from stintlab.functions.styles import RACE_LAPS, estimate_strategy_impact
from stintlab.operators.stints import WEAR_THRESHOLD_S

LIGHT_WEAR_S = 0.05


def render_pit_advice(pit_calls: DataFrame) -> DataFrame:
    """Render advice for pit requests with their evidence, forecast summary and pit call."""
    current_lap = col("current_lap")
    headline = (
        when(col("status") != "ok", "No call")
        .when(col("should_pit"), "Pit now")
        .otherwise("Stay out")
    )
    pit_window_status = (
        when(current_lap < col("window_start"), "has not opened yet")
        .when(current_lap > col("window_end"), "has closed")
        .otherwise("is open")
    )
    return _with_advice_text(
        pit_calls,
        headline,
        _format_sentence(
            "%s is on lap %d of %d, on %s tires aged %d.",
            *("driver", current_lap, "total_laps", "current_compound", "tire_age"),
        ),
        when(
            col("status") != "ok",
            "No stint of this car is long enough to measure wear.",
        ),
        _format_sentence(
            "The chance of a stop within five laps is %.0f%%, against a cut-off of %.0f%%.",
            *(col("pit_probability") * 100, col("threshold") * 100),
        ),
        _format_sentence(
            "The pit window, laps %d to %d, %s.",
            "window_start",
            "window_end",
            pit_window_status,
        ),
        when(
            col("trend") != 0,
            _format_sentence("Recent pace moves by %+.3f s a lap.", "trend"),
        ),
        _format_sentence(
            "Over the next %d laps a fresh set is forecast at %+.1f s against the last lap's pace.",
            *("forecast_laps", "total_loss_s"),
        ),
    )


def render_stint_advice(stints: DataFrame) -> DataFrame:
    """Render one text per request from stint requests joined to `compute_stint_wear` rows."""
    wear = col("degradation_per_lap_s")
    wear_label = (
        when(wear > WEAR_THRESHOLD_S, "Heavy wear")
        .when(wear > LIGHT_WEAR_S, "Normal wear")
        .when(wear >= 0, "Light wear")
        .otherwise("Pace improved")
    )
    stint_summary = concat_ws(
        " ",
        _format_sentence(
            "Stint %d of %s (%s, laps %d to %d) went from %.3f s to %.3f s, %+.3f s a lap: %s.",
            *("stint", "driver", coalesce("compound", lit("unknown tires"))),
            *(
                "start_lap",
                "end_lap",
                "first_clean_s",
                "last_clean_s",
                wear,
                lower(wear_label),
            ),
        ),
        _format_sentence("The track averaged %.1f C.", "avg_track_temp"),
    )
    summaries = sort_array(collect_list(struct("stint", stint_summary.alias("text"))))
    per_request = stints.groupBy("request_id").agg(
        max_by(wear_label, wear).alias("worst"),
        array_join(summaries["text"], " ").alias("accounts"),
    )
    return _with_advice_text(per_request, col("worst"), col("accounts"))


def render_undercut_advice(evidence: DataFrame) -> DataFrame:
    """Render advice for undercut requests with their evidence.

    Both cars incur the pit loss, so the undercut depends on the time the rival loses on worn
    tires, relative to new ones, in the few laps before it can respond.
    """
    loss_per_lap = greatest(col("their_degradation") * col("their_tire_age"), lit(0.0))
    gain = when(col("their_stint").isNotNull(), loss_per_lap * UNDERCUT_WITHIN_LAPS)
    headline = (
        when(gain > col("gap_seconds"), "Try the undercut")
        .when(gain.isNotNull(), "Hold position")
        .otherwise("No call")
    )
    own_wear = when(col("your_stint").isNotNull(), col("your_degradation"))
    return _with_advice_text(
        evidence,
        headline,
        _format_sentence(
            "%s is %.1f s behind %s, on tires aged %d against %d; a stop costs each about %.0f s.",
            *("driver", "gap_seconds", "driver_ahead"),
            *("your_tire_age", "their_tire_age", "pit_loss_s"),
        ),
        _format_sentence("Our latest stint moved by %+.3f s a lap.", own_wear),
        _format_sentence(
            "Theirs moved by %+.3f s a lap, so new tires would gain about %.1f s in %d laps.",
            *("their_degradation", gain, lit(UNDERCUT_WITHIN_LAPS)),
        ),
        when(gain.isNull(), "Nothing is known about the rival's wear."),
    )


def render_style_advice(driver_pairs: DataFrame) -> DataFrame:
    """Render driving style advice for `styles.label_pairs` rows."""
    pace_diff = col("pace_diff")
    wear_diff = col("degradation_diff")
    impact = estimate_strategy_impact(pace_diff, wear_diff)
    return _with_advice_text(
        driver_pairs,
        col("reading"),
        _format_sentence(
            "Against %s, %s laps at %+.3f s and wears the tires at %+.4f s a lap.",
            *(
                "other_driver",
                "driver",
                pace_diff.cast("double"),
                wear_diff.cast("double"),
            ),
        ),
        _format_sentence("The styles read %s and %s.", "style", "other_style"),
        _format_sentence(
            "That moves the stop %d laps %s and comes to %+.1f s over %d laps.",
            *(
                impact[name]
                for name in ("pit_shift_laps", "pit_direction", "race_time_delta_s")
            ),
            lit(RACE_LAPS),
        ),
    )


def render_vote_advice(decisions: DataFrame) -> DataFrame:
    """Render the voters, risk and alternative for race states with their advice and vote."""
    is_pit_now = col("decision") == "PIT_NOW"
    is_neutralised = col("pit_window_open")
    pit_score = nan_to_null("pit_score")
    predicted_pit = holds(col("should_pit"))
    flag_label = translate("situation", "_", " ")
    voters = {
        side: concat_ws(
            ", ",
            *(
                when(condition, f"{name} ({weight})")
                for name, weight, condition in rules
            ),
        )
        for side, rules in build_vote_rules().items()
    }
    risk = (
        when(
            is_pit_now & is_neutralised,
            _format_sentence("Rivals can stop as cheaply under the %s.", flag_label),
        )
        .when(is_pit_now, "A stop at racing speed may cost track position.")
        .when(
            is_neutralised,
            _format_sentence(
                "Staying out gives up a cheap stop under the %s.", flag_label
            ),
        )
        .when(
            col("cliff_risk") != "Low",
            "The tires may reach the cliff before the next call.",
        )
        .otherwise("The tires will keep fading.")
    )
    alternative = (
        when(
            is_pit_now & is_neutralised,
            "Staying out instead would mean a full-price stop later.",
        )
        .when(is_pit_now, "Staying out instead would be a bet on a safety car.")
        .when(is_neutralised, "Stop before the restart if one more voter calls for it.")
        .when(
            ~predicted_pit,
            "Think again if the score reaches the cut-off or a flag falls.",
        )
    )
    return _with_advice_text(
        decisions,
        when(is_pit_now, "Pit now").otherwise("Stay out"),
        _format_sentence(
            "The vote is %d to stop and %d to stay.", "pit_votes", "stay_votes"
        ),
        when(is_pit_now, _format_sentence("Fit %s tires.", "target_tire")),
        when(col("pit_votes") == col("stay_votes"), "A tie keeps the car out."),
        when(
            col("pit_votes") > 0,
            _format_sentence("For stopping: %s.", voters["pit_votes"]),
        ),
        when(
            col("stay_votes") > 0,
            _format_sentence("For staying: %s.", voters["stay_votes"]),
        ),
        _format_sentence(
            "The pit score is %.3f against a cut-off of %.2f.", pit_score, "threshold"
        ),
        when(pit_score.isNull(), "There is no pit score, which counts for staying."),
        _format_sentence(
            "The tires score %.1f of 10, with a %s risk of the cliff.",
            *("condition_score", lower("cliff_risk")),
        ),
        when(col("overheating"), "A tire is overheating."),
        when(col("fuel_critical"), "Fuel is running out."),
        _format_sentence("The main threat is %s.", "main_threat"),
        _format_sentence(
            "%s can be undercut until lap %d.", "undercut_target", "undercut_by_lap"
        ),
        _format_sentence(
            "%s may undercut us on lap %d.", "risk_driver", "expected_pit_lap"
        ),
        _format_sentence("%s.", "opportunity"),
        _format_sentence("Watch for %s.", "hazard"),
        risk,
        alternative,
    )


def _format_sentence(template: str, *values: Column | str) -> Column:
    """Format `template` with `values`, or return null if any value is null."""
    columns = [as_column(value) for value in values]
    all_non_null = ~array_contains(
        array(*(column.isNull() for column in columns)), True
    )
    return when(all_non_null, format_string(template, *columns))


def _with_advice_text(df: DataFrame, headline: Column, *sentences: Column) -> DataFrame:
    advice = concat_ws(" ", concat(headline, lit(".")), *sentences)
    return df.withColumns({"headline": headline, "advice": advice})
