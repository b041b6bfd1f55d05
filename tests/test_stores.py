"""Tests for stored tables under reruns, interrupted writes and out-of-order changes."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stintlab.keys import LAP_KEYS
from stintlab.plans import store, store_sql
from stintlab.plans.pace_sql import RACING_LAPS_SQL
from stintlab.sources import versioned
from stintlab.sources.session_store import SessionStore
from stintlab.sources.versioned import SESSIONS_PER_BUCKET, KeyedTable
from stintlab.sources.workspace import matching_paths
from stintlab.streaming.view import BatchScope
from tests.support import (
    NOON,
    assert_matches_sql,
    append_input_file,
    create_df,
    lap,
    session,
)


def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path):
    schema = "key int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().collect() == []
    table.upsert(0, create_df(spark, schema, (1, "a"), (2, "b"), (3, "c")))
    table.upsert(
        1, create_df(spark, schema, (1, None)), delete=create_df(spark, "key int", (2,))
    )
    table.upsert(2, create_df(spark, schema, (4, "d")))
    written_df = table.replace(
        3, table.read(), create_df(spark, schema, (1, None), (4, "e"))
    )
    assert written_df.collect() == [(4, "e")]
    assert sorted(table.read().collect()) == [(1, None), (4, "e")]
    assert sorted(table.read(before=2).collect()) == [(1, None), (3, "c")]
    table.replace(4, table.read(), create_df(spark, schema))
    assert table.read().collect() == []


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    schema = "key int, value string"
    original_write = KeyedTable._write

    def upsert_and_read(version: int, *rows: tuple) -> list:
        table = KeyedTable(spark, str(tmp_path), schema, ["key"])
        assert table.next_version() == version
        table.upsert(version, create_df(spark, schema, *rows))
        return sorted(table.read().collect())

    def fail_after_merge(table, df, name):
        result = original_write(table, df, name)
        if name.endswith("merged"):
            raise InterruptedError
        return result

    upsert_and_read(0, (1, "a"), (2, "b"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_write", fail_after_merge)
        upsert_and_read(1, (1, "lost"))
    assert upsert_and_read(1, (2, "c")) == [(1, "a"), (2, "c")]


def test_file_listings_and_reads_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    schema = "session_id bigint, driver string, laps int"
    listed_paths = []
    io_counts = []
    previous_run_table = KeyedTable(
        spark, str(tmp_path), schema, ["session_id", "driver"]
    )
    previous_run_table.upsert(0, create_df(spark, schema, (3, "A", 0)))

    def record_matching_paths(*args):
        listed_paths.extend(paths := matching_paths(*args))
        return paths

    monkeypatch.setattr(versioned, "matching_paths", record_matching_paths)
    table = KeyedTable(spark, str(tmp_path), schema, ["session_id", "driver"], grace=2)
    table.upsert(1, create_df(spark, schema, (SESSIONS_PER_BUCKET, "quiet", 1)))
    for version in range(2, 25):
        listed_paths.clear()
        batch_df = table.upsert(version, create_df(spark, schema, (3, "A", version)))
        input_files = table.read(version + 1, {0}).inputFiles() + batch_df.inputFiles()
        io_counts.append(
            (len(listed_paths), len(input_files), len(list(tmp_path.iterdir())))
        )
    assert set(io_counts[3:]) == {(2, 2, 5)}
    assert (tmp_path / "version=0").exists()
    assert sorted(table.read().collect()) == [
        (3, "A", 24),
        (SESSIONS_PER_BUCKET, "quiet", 1),
    ]


def test_session_is_replaced_atomically(spark, tmp_path, monkeypatch):
    for dataset, wear_ms in (("worn", 400), ("steady", 0)):
        append_input_file(tmp_path / dataset, "race_sessions", [session(1)])
        laps = [lap(1, "A", n, 90_000 + n * wear_ms) for n in range(1, 8)]
        append_input_file(tmp_path / dataset, "laps", laps)
        append_input_file(tmp_path / dataset, "weather", [])
    worn_dir, steady_dir, store_dir = (
        str(tmp_path / name) for name in ("worn", "steady", "store")
    )
    session_store = SessionStore(spark, store_dir)

    store.process_sessions(spark, worn_dir, store_dir)
    files_before = sorted((tmp_path / "store").rglob("*"))
    store.process_sessions(spark, steady_dir, store_dir)
    assert sorted((tmp_path / "store").rglob("*")) == files_before

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SessionStore, "commit", fail_commit)
        store.process_sessions(spark, steady_dir, store_dir, force=True)
    assert session_store.read("windows").collect() == [(1, "SOFT", 1, 2, 8)]

    store.process_sessions(spark, steady_dir, store_dir, force=True)
    assert session_store.read("windows").collect() == []
    assert [row.lap_time_s for row in session_store.read("laps").collect()] == [
        90.0
    ] * 7


def test_merge_handles_out_of_order_laps_and_revisions(spark, tmp_path):
    def make_revision(revision_id: int, lap_number: int, withdrawn: bool) -> dict:
        fields = {
            "revision_id": revision_id,
            "revised_at": NOON + timedelta(hours=revision_id),
        }
        return lap(
            1, "A", lap_number, 80_000 + revision_id, withdrawn=withdrawn, **fields
        )

    first_batch = [make_revision(9, 1, True), make_revision(2, 2, True)]
    first_batch += [make_revision(4, 5, False), make_revision(5, 7, True)]
    second_batch = [
        make_revision(1, 1, False),
        make_revision(8, 2, False),
        make_revision(3, 4, False),
    ]
    for lap_numbers, revisions in (
        ((1, 2, 3), first_batch),
        ((3, 5, 6, 7), second_batch),
    ):
        append_input_file(
            tmp_path, "laps", [lap(1, "A", n, 90_000) for n in lap_numbers]
        )
        append_input_file(tmp_path, "lap_revisions", revisions)
        merged_df = store.merge_lap_revisions(
            spark, str(tmp_path), str(tmp_path / "table")
        )
    assert_matches_sql(merged_df, store_sql.MERGED_LAPS_SQL, tmp_path)


def test_rows_read_and_rewritten_per_batch_do_not_grow_with_table_size(spark, tmp_path):
    schema = "session_id bigint, driver string, laps int"
    io_row_counts = []
    batch_df = create_df(spark, schema, (3, "A", 2))
    for num_buckets in (1, 10):
        table = KeyedTable(
            spark, str(tmp_path / str(num_buckets)), schema, ["session_id", "driver"]
        )
        history_df = spark.range(num_buckets * SESSIONS_PER_BUCKET)
        table.upsert(
            0, history_df.selectExpr("id AS session_id", "'A' AS driver", "1 AS laps")
        )
        table.upsert(1, batch_df)
        affected_df = BatchScope(batch_df).read(table, 2)
        assert affected_df.collect() == batch_df.collect()
        input_files = [
            Path(file.removeprefix("file:")) for file in affected_df.inputFiles()
        ]
        output_files = list(
            (tmp_path / str(num_buckets) / "version=1" / "merged").rglob("*.parquet")
        )
        io_row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in input_files + output_files)
        )
        assert table.read().count() == num_buckets * SESSIONS_PER_BUCKET
    assert io_row_counts == [2 * SESSIONS_PER_BUCKET] * 2


def test_reload_stores_revised_laps(spark, odd_data, tmp_path):
    store.reload_revised_sessions(spark, odd_data, str(tmp_path))
    expected_sql = f"""
        SELECT session_id, driver, lap_number, lap_time_ms FROM ({store_sql.MERGED_LAPS_SQL})
        SEMI JOIN race_sessions USING (session_id) WHERE lap_time_ms BETWEEN 70001 AND 119999"""
    laps_df = SessionStore(spark, str(tmp_path)).read("laps")
    assert_matches_sql(laps_df.select(*LAP_KEYS, "lap_time_ms"), expected_sql, odd_data)


def test_deleted_session_is_not_served_and_is_dropped_by_compaction(spark, tmp_path):
    def make_command(command_id: int, session_id: int, action: str) -> dict:
        return {
            "command_id": command_id,
            "session_id": session_id,
            "action": action,
            "issued_at": NOON,
        }

    store_dir = tmp_path / "store"
    append_input_file(tmp_path, "race_sessions", [session(1), session(2)])
    append_input_file(
        tmp_path,
        "laps",
        [lap(sid, "A", n, 90_000 + n) for sid in (1, 2) for n in (1, 2, 3)],
    )
    append_input_file(tmp_path, "weather", [])
    for commands in (
        [make_command(1, 1, "load"), make_command(2, 2, "load")],
        [make_command(3, 2, "delete")],
    ):
        append_input_file(tmp_path, "session_commands", commands)
        store.apply_session_commands(spark, str(tmp_path), str(store_dir))

    expected_sql = (
        f"SELECT {', '.join(LAP_KEYS)} FROM ({RACING_LAPS_SQL}) WHERE session_id = 1"
    )
    laps_df = SessionStore(spark, str(store_dir)).read("laps")
    assert_matches_sql(laps_df.select(*LAP_KEYS), expected_sql, tmp_path)
    compacted_dir = tmp_path / "copy"
    report_df = store.compact_session_store(
        spark, str(tmp_path), str(store_dir), str(compacted_dir)
    )
    assert sorted(report_df.filter("part = 'laps'").collect()) == [
        (1, "laps", 3, 3),
        (2, "laps", 3, 0),
    ]
    laps_df = SessionStore(spark, str(compacted_dir)).read("laps")
    assert_matches_sql(laps_df.select(*LAP_KEYS), expected_sql, tmp_path)
    compacted_files = compacted_dir.rglob("bucket=*/*.parquet")
    assert {
        sid
        for file in compacted_files
        for sid in pq.read_table(file)["session_id"].to_pylist()
    } == {1}

    driver_keys = [(1, "A"), (1, "B"), (2, "A")]
    view_requests = [
        {
            "request_id": n,
            "kind": "history",
            "session_id": sid,
            "driver": driver,
            "start_lap": 2,
        }
        for n, (sid, driver) in enumerate(driver_keys)
    ]
    append_input_file(tmp_path / "asked", "view_requests", view_requests)
    append_input_file(tmp_path / "asked", "pit_requests", [])
    files_before = sorted(store_dir.rglob("*"))
    responses_df = store.answer_from_store(
        spark, str(tmp_path / "asked"), str(store_dir)
    )
    assert sorted(row[1:6] for row in responses_df.collect()) == [
        (0, "ok", [2, 3], [90.002, 90.003], [None, None]),
        (1, "no_data", None, None, None),
        (2, "not_loaded", None, None, None),
    ]
    assert sorted(store_dir.rglob("*")) == files_before
