"""Operator tests against hand-computed or brute-force expected results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from stintlab.operators import (
    ordering,
    pace,
    race_plans,
    rivals,
    runs,
    stints,
    training,
)
from stintlab.operators.skew import salted_join
from stintlab.operators.weather import explode_time_cells, with_nearest_weather
from stintlab.plans.pace import nearest_weather
from stintlab.plans.pace_sql import NEAREST_WEATHER_SQL
from stintlab.plans.standings_sql import LAP_RIVAL_THREATS_SQL
from stintlab.sources.schemas import SCHEMAS
from stintlab.sources.tables import racing_laps
from stintlab.sources.workspace import create_small_df
from tests.support import (
    assert_matches_sql,
    append_input_file,
    create_df,
    lap,
    session,
    settings,
)


@pytest.fixture
def two_stints(spark):
    soft = [125_000, 90_000, 90_200, 90_400, 90_800, 91_200, 91_600]
    hard = [120_000, 91_000, None, 91_100, 91_300]
    laps = [lap(1, "A", n, time) for n, time in enumerate(soft, start=1)]
    laps += [
        lap(1, "A", n, time, stint=2, compound="HARD")
        for n, time in enumerate(hard, start=8)
    ]
    return racing_laps(
        create_small_df(spark, laps, SCHEMAS["laps"]), "stint", "compound", "tire_age"
    )


def test_wear_excludes_warm_up_and_pit_window_requires_degradation(two_stints):
    wear = stints.compute_stint_wear(two_stints)
    soft, hard = sorted(
        wear.select("stint", "degradation_per_lap_s", "linear_rate").collect()
    )
    assert tuple(soft) == pytest.approx((1, 0.3, 0.4))
    assert tuple(hard) == (2, 0, 0)
    assert stints.find_pit_windows(wear).collect() == [(1, "SOFT", 1, 3, 9)]


def test_trends_divide_by_lap_count_not_interval_count(two_stints):
    trends = two_stints.select(
        "lap_number", pace.snapshot_trend(), pace.training_trend(), pace.live_trend()
    )
    assert tuple(max(trends.collect())) == pytest.approx((12, 0.02, 0.06, -0.075))


def test_nearest_weather_breaks_ties_by_earlier_sample(spark):
    clocks = [10, 60, 90, 91, 500, None]
    laps = [lap(1, "A", n, 90_000, clock_ms=clock) for n, clock in enumerate(clocks)]
    samples = [{"session_id": 1, "clock_ms": clock} for clock in (60, 120, 60)]
    matched = with_nearest_weather(
        create_small_df(spark, laps, SCHEMAS["laps"]),
        create_small_df(spark, samples, SCHEMAS["weather"]),
    )
    nearest = [row.sample_clock_ms for row in matched.sort("lap_number").collect()]
    assert nearest == [60, 60, 60, 120, 120, None]


def test_nearest_weather_matches_at_any_distance_with_single_laps_scan(spark, tmp_path):
    rng = random.Random(4)
    clocks = {1: [-(10**15), *range(0, 400, 2), 10**9, 10**15], 2: [7], 3: []}
    midpoint = 5 * 10**8 + 199
    times = [
        None,
        -(10**17),
        10**17,
        midpoint,
        midpoint + 1,
        *rng.sample(range(500), 90),
    ]
    samples = [
        {"session_id": s, "clock_ms": clock} for s in clocks for clock in clocks[s]
    ]
    append_input_file(tmp_path, "weather", samples)
    laps = [
        lap(s, "A", n, 90_000, clock_ms=time)
        for s in clocks
        for n, time in enumerate(times)
    ]
    append_input_file(tmp_path, "laps", laps)
    matched = nearest_weather(spark, str(tmp_path))
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert (
        len(
            [
                line
                for line in plan.splitlines()
                if "Relation" in line and "lap_" in line
            ]
        )
        == 1
    )
    assert_matches_sql(matched, NEAREST_WEATHER_SQL, tmp_path)


def test_weather_join_fanout_is_bounded_for_bursty_samples(spark):
    bursts = [
        *range(20_000),
        *range(10**6, 10**6 + 30_000, 7),
        *range(0, 10**8, 60_000),
    ]
    clocks = sorted({-(2**63), *bursts, *(3**power for power in range(39)), 2**63 - 1})
    weather = create_df(
        spark, "session_id bigint, clock_ms bigint", *((1, ts) for ts in clocks)
    )
    cells = explode_time_cells(weather).toPandas()
    assert cells.groupby(["size_bits", "cell"]).size().max() <= 6
    assert (
        cells.groupby("clock_ms").size().max() <= 5 and cells.size_bits.nunique() <= 17
    )

    times = [-(2**62), 2**62, *random.Random(5).sample(range(2 * 10**6), 500)]
    schema = "session_id bigint, driver string, clock_ms bigint"
    laps = create_df(spark, schema, *((1, "A", ts) for ts in times))
    matched = with_nearest_weather(laps, weather, ()).collect()
    assert sorted(row.clock_ms for row in matched) == sorted(times)
    for row in matched:
        assert row.sample_clock_ms == min(clocks, key=lambda ts: abs(ts - row.clock_ms))


def test_faster_tire_wear_moves_planned_stop_earlier(spark):
    stint_schema = (
        "session_id long, driver string, stint int, compound string, pit_lap int"
    )
    fit_schema = "session_id long, event_id long, session_name string, driver string, compound string"
    stint_rows = [
        (1, "A", 1, "MEDIUM", 4),
        (1, "A", 2, "HARD", None),
        (1, "B", 1, "HARD", 3),
    ]
    plans = race_plans.plan_single_stops(
        create_df(spark, stint_schema, *stint_rows),
        create_df(
            spark,
            f"{fit_schema}, slope double",
            (9, 1, "Practice 1", "A", "MEDIUM", 0.24),
        ),
        create_df(
            spark, "session_id long, event_id long, scheduled_laps int", (1, 1, 13)
        ),
    )
    assert [tuple(row[3:]) for row in sorted(plans.collect())] == [
        pytest.approx((0.24, 0.08, 1, 3, 22 + 0.24 * 3 + 0.08 * 45, 3, 4, 4, -1)),
        pytest.approx((0.08, 0.08, 0, 6, 22 + 0.08 * (15 + 21), 6, 6, None, None)),
    ]


def test_breakeven_is_first_lap_where_cumulative_wear_reaches_pit_loss(spark):
    slopes = [(0.1,), (0.4,), (22 / 820,), (0.02,), (0.0,), (-1.0,), (None,)]
    rows = runs.with_breakeven(create_df(spark, "slope double", *slopes)).collect()
    assert [row.breakeven_lap for row in rows] == [21, 10, 40, None, None, None, None]


def test_pit_label_uses_pit_entries_only_when_enabled(spark):
    laps = [lap(1, "A", 1, 90_000), lap(1, "A", 2, 90_000, pit_in_ms=1)]
    labels = create_small_df(spark, laps, SCHEMAS["laps"]).select(
        "lap_number", training.pit_label(), training.pit_label(use_pit_entries=True)
    )
    assert sorted(labels.collect()) == [(1, 0, 1), (2, 0, 0)]


def test_sliced_scan_matches_sequential_reference(spark, tiny_slices):
    rng = random.Random(1)
    values = [rng.choice([None, None, None, 1, 5]) for _ in range(400)]
    hot_rows = [("hot", key, value) for key, value in enumerate(values)]
    df = create_df(
        spark, "name string, key int, value int", *reversed(hot_rows), ("small", 7, 2)
    )
    scanned = ordering.with_ordered_scan(
        df,
        ["name"],
        ["key"],
        place=ordering.place(),
        before=ordering.exclusive_cumsum("value"),
        size=ordering.size(),
        first_key=ordering.first("key"),
        earlier=ordering.lag_non_null("value"),
        later=ordering.lead_non_null("value"),
    )
    sums = [0, *accumulate(value or 0 for value in values)]
    lags = [next(filter(None, reversed(values[:i])), None) for i in range(400)]
    leads = [next(filter(None, values[i + 1 :]), None) for i in range(400)]
    expected = [
        (*row, i + 1, sums[i], 400, 0, lags[i], leads[i])
        for i, row in enumerate(hot_rows)
    ]
    assert sorted(scanned.collect()) == [
        *expected,
        ("small", 7, 2, 1, 0, 1, 7, None, None),
    ]
    assert "_slice" in scanned._jdf.queryExecution().executedPlan().toString()


def test_rival_threats_in_dense_field_match_all_pairs_reference(spark, tmp_path):
    rng = random.Random(2)
    clocks = [step * 5000 + offset for step in range(-5, 80) for offset in (0, 0, 1)]
    ages = [None, *range(30)]
    laps = [
        lap(
            1,
            f"D{car}",
            n,
            90_000,
            clock_ms=rng.choice(clocks),
            tire_age=rng.choice(ages),
        )
        for n, num_cars in ((1, 600), (2, 25), (3, 1))
        for car in range(num_cars)
    ]
    append_input_file(tmp_path, "laps", laps)
    append_input_file(tmp_path, "race_sessions", [session(1)])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        threats = rivals.compute_lap_threats(
            create_small_df(spark, laps, SCHEMAS["laps"])
        )
        assert_matches_sql(threats, LAP_RIVAL_THREATS_SQL, tmp_path)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS key")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        joined = salted_join(
            facts, facts.groupBy("key").count(), ["key"], spread_by=["id"]
        )
        sizes = [
            row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 3000
    assert max(sizes) < 2000


def test_aqe_skew_join_further_splits_salted_hot_key(spark):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        joined = salted_join(
            facts, spark.range(9).toDF("key"), ["key"], spread_by=["id"], salts=2
        )
        assert len(joined.collect()) == 20_006
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
