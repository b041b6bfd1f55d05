"""Tests that rendered advice text reflects the values in its input row."""

from decimal import Decimal

import pytest

from stintlab.operators import decisions, narration
from stintlab.sources.schemas import SCHEMAS
from stintlab.sources.workspace import create_small_df
from tests.support import create_df

FRESH, WORN = ({"compound": "HARD", "age": age} for age in (3, 14))
STATES = {
    "safety car": {
        "tire": WORN,
        "pit_score": 0.1,
        "race_control": {"safety_car": True},
    },
    "tie": {
        "tire": FRESH,
        "pit_score": None,
        "race_control": {"virtual_safety_car": True},
    },
    "score alone": {"tire": FRESH, "pit_score": 0.75},
    "quiet": {"tire": FRESH, "pit_score": 0.05},
}


@pytest.fixture(scope="module")
def advice(spark):
    records = [state | {"driver": name} for name, state in STATES.items()]
    decisions_df = decisions.with_decision(
        create_small_df(spark, records, SCHEMAS["race_states"])
    )
    return dict(
        narration.render_vote_advice(decisions_df).select("driver", "advice").collect()
    )


def test_safety_car_stop_advice_omits_waiting_for_safety_car(advice):
    text = advice["safety car"]
    assert text.startswith("Pit now. The vote is 3 to stop and 2 to stay.")
    assert "For stopping: race control (3). For staying: the pit score (2)." in text
    assert (
        "as cheaply under the safety car" in text and "bet on a safety car" not in text
    )


def test_tie_under_virtual_safety_car_mentions_missed_cheap_stop(advice):
    text = advice["tie"]
    assert "A tie keeps the car out." in text and "There is no pit score" in text
    assert "gives up a cheap stop under the virtual safety car" in text
    assert "flag falls" not in text and "flag falls" in advice["quiet"]


def test_score_only_stop_advice_includes_score_and_threshold(advice):
    text = advice["score alone"]
    assert "For stopping: the pit score (2). For staying: the tires (1)." in text
    assert "The pit score is 0.750 against a cut-off of 0.40." in text
    assert text.endswith("Staying out instead would be a bet on a safety car.")


def test_stint_advice_starts_with_worst_wear(spark):
    schema = """request_id int, driver string, stint int, compound string, start_lap int,
        end_lap int, first_clean_s double, last_clean_s double, degradation_per_lap_s double,
        avg_track_temp double"""
    rows = [
        (1, "A", 2, None, 9, 14, 90, 91, 0.25, None),
        (1, "A", 1, "SOFT", 1, 8, 90, 90, 0, 31),
    ]
    assert narration.render_stint_advice(
        create_df(spark, schema, *rows)
    ).first().advice == (
        "Heavy wear. Stint 1 of A (SOFT, laps 1 to 8) went from 90.000 s to 90.000 s, "
        "+0.000 s a lap: light wear. The track averaged 31.0 C. Stint 2 of A (unknown tires, "
        "laps 9 to 14) went from 90.000 s to 91.000 s, +0.250 s a lap: heavy wear."
    )


def test_undercut_is_advised_when_gain_exceeds_gap(spark):
    evidence = create_df(
        spark, "gap_seconds double, their_stint int", (2.9, 1), (3.1, 1), (1, None)
    )
    evidence = evidence.selectExpr(
        *(
            "*",
            "'A' AS driver",
            "'B' AS driver_ahead",
            "5 AS your_tire_age",
            "1 AS your_stint",
        ),
        *(
            "10 AS their_tire_age",
            "0D AS your_degradation",
            "0.1D AS their_degradation",
        ),
        "22D AS pit_loss_s",
    )
    near, far, unknown = narration.render_undercut_advice(evidence).collect()
    assert (near.headline, far.headline) == ("Try the undercut", "Hold position")
    assert "gain about 3.0 s in 3 laps" in near.advice and unknown.headline == "No call"


def test_style_advice_includes_race_impact(spark):
    pair = {"pace_diff": Decimal("-0.6"), "degradation_diff": Decimal("0.03")}
    pairs = create_small_df(
        spark, [pair], "pace_diff decimal(9,3), degradation_diff decimal(9,4)"
    )
    label_cols = ("driver", "other_driver", "reading", "style", "other_style")
    labelled_df = pairs.selectExpr("*", *(f"'{name}' AS {name}" for name in label_cols))
    text = narration.render_style_advice(labelled_df).first().advice
    assert "laps at -0.600 s and wears the tires at +0.0300 s a lap" in text
    assert text.endswith(
        "moves the stop 3 laps earlier and comes to -19.0 s over 50 laps."
    )
