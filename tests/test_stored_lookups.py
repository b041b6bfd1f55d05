"""Tests that stored lap lookups list files once and shuffle only laps a request may need."""

import pytest

from stintlab.keys import DRIVER_KEYS
from stintlab.operators import skew
from stintlab.sources import versioned
from stintlab.sources.versioned import SESSIONS_PER_BUCKET, CatalogedStore
from tests.support import create_df, settings, count_shuffles_with_column

LAPS_SCHEMA = "session_id bigint, driver string, lap_number int"
SESSION_IDS = [bucket * SESSIONS_PER_BUCKET for bucket in (-1, 0, 1, 11)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    store = CatalogedStore(
        spark, store_dir, "session_id", "session_id bigint", {"laps": LAPS_SCHEMA}
    )
    for version, session_ids in enumerate([SESSION_IDS, SESSION_IDS[1:2]]):
        laps_df = create_df(
            spark, LAPS_SCHEMA, *((sid, "A", version) for sid in session_ids)
        )
        store.commit(
            version, store.parts["laps"].write(laps_df, version).select("session_id")
        )
    return store


@pytest.mark.parametrize("most_rows, shuffles", [(4, 0), (3, 1)])
def test_laps_shuffle_only_if_catalog_exceeds_broadcast_limit(
    spark, store, monkeypatch, most_rows, shuffles
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        laps_df = store.read("laps")
        assert count_shuffles_with_column(laps_df, "lap_number") == shuffles
        assert sorted(laps_df.collect()) == [
            (sid, "A", int(sid == 0)) for sid in SESSION_IDS
        ]


def test_buckets_of_one_version_are_listed_in_one_call(store, monkeypatch):
    calls = []
    original_matching_paths = versioned.matching_paths
    monkeypatch.setattr(
        versioned,
        "matching_paths",
        lambda *args: calls.append(args) or original_matching_paths(*args),
    )
    laps_df = store.parts["laps"].read([(0, -1), (0, 1), (0, 5)])
    assert sorted(row.session_id for row in laps_df.collect()) == SESSION_IDS[::2]
    assert len(calls) == 1


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    laps_df = spark.range(20_000).selectExpr(
        "id div 4 AS session_id", "string(id % 2) driver", "id"
    )
    keys_df = spark.range(900).selectExpr(
        "int(id % 300) AS session_id", "'1' AS driver"
    )
    keys_df = keys_df.union(
        create_df(spark, "session_id int, driver string", (None, None))
    )
    filtered_df = skew.bloom_prefilter(laps_df, keys_df, DRIVER_KEYS)
    assert count_shuffles_with_column(filtered_df, "driver") == 0
    lap_ids = [row.id for row in filtered_df.collect()]
    assert (
        set(range(1, 1200, 2)) <= set(lap_ids)
        and len(lap_ids) == len(set(lap_ids)) < 610
    )
