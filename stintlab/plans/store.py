"""Jobs that maintain stored tables. Each is safe to interrupt at any point and rerun."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stintlab.keys import LAP_KEYS, SESSION_KEYS
from stintlab.operators import commands, requests, revisions
from stintlab.operators.answers import answer_requests
from stintlab.operators.skew import salted_join
from stintlab.operators.stints import find_pit_windows, compute_stint_wear
from stintlab.plans import inputs
from stintlab.plans.requests import quarantine
from stintlab.sources.session_store import SessionStore
from stintlab.sources.tables import Tables, racing_laps
from stintlab.sources.versioned import KeyedTable
from stintlab.sources.workspace import materialize, resolve_output_folder


def process_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Incrementally update the session store and return its catalog.

    Only sessions missing from the catalog are processed. Set `force` to reprocess all sessions.
    """
    tables = Tables(spark, data_dir)
    store = _open_session_store(spark, store_dir)
    sessions = tables.read("race_sessions")
    pending_sessions = sessions if force else store.unprocessed(sessions)
    store.process(pending_sessions, tables.read("laps"), tables.read("weather"))
    return store.catalog.read().drop("location", "processed_at", "data_version")


def reload_revised_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reprocess sessions with revised laps and return the changes to their pit windows.

    Sessions missing from the store are processed first. The old window is always computed from
    the unrevised laps, so a rerun returns the same result.
    """
    tables = Tables(spark, data_dir)
    store = _open_session_store(spark, store_dir)
    process_sessions(spark, data_dir, store.path)

    lap_revisions = tables.read("lap_revisions")
    revised_keys = lap_revisions.select(*SESSION_KEYS).distinct()
    revised_sessions = materialize(
        tables.read("race_sessions").join(revised_keys, SESSION_KEYS, "semi")
    )
    laps = inputs.read_session_laps(tables, revised_sessions)
    revised_laps = revisions.apply_revisions(laps, lap_revisions, keep_copies=True)
    store.process(revised_sessions, revised_laps, tables.read("weather"))

    old_windows = find_pit_windows(
        compute_stint_wear(racing_laps(tables.by_car(laps), *inputs.TIRE_COLUMNS))
    )
    return revisions.diff_pit_windows(
        old_windows, store.read("windows").join(revised_sessions, SESSION_KEYS, "semi")
    )


def apply_session_commands(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply a log of load and delete commands to the session store, and report each outcome.

    Only the log's net effect is applied, in a single commit, so a session is processed at most
    once regardless of how often it was requested. Deletes are logical: readers no longer see the
    session, and `compact_session_store` produces a store with its rows physically removed.
    """
    tables = Tables(spark, data_dir)
    store = _open_session_store(spark, store_dir)
    sessions = tables.read("race_sessions")
    catalog = store.catalog.read()
    outcomes = materialize(
        commands.with_outcomes(tables.read("session_commands"), sessions, catalog)
    )
    net_effects = materialize(commands.compute_net_effects(outcomes))
    dropped_sessions = net_effects.filter("NOT ends_stored")
    entries_to_delete = catalog.join(dropped_sessions, SESSION_KEYS, "semi")
    store.process(
        sessions.join(net_effects.filter("needs_processing"), SESSION_KEYS, "semi"),
        tables.read("laps"),
        tables.read("weather"),
        delete=entries_to_delete,
    )

    # Sessions that were loaded and then deleted never reach the catalog, so count their source laps.
    dropped_counts = (
        racing_laps(inputs.read_session_laps(tables, dropped_sessions))
        .groupBy(*SESSION_KEYS)
        .count()
    )
    lap_counts = store.catalog.read().selectExpr(
        *SESSION_KEYS, "total_laps", "true AS stored_at_end"
    )
    lap_counts = lap_counts.union(
        dropped_counts.selectExpr(*SESSION_KEYS, "count", "false")
    )
    is_accepted_load = "action = 'load' AND outcome != 'rejected'"
    return salted_join(
        outcomes, lap_counts, SESSION_KEYS, "left", spread_by=["command_id"]
    ).selectExpr(
        "command_id",
        "session_id",
        "outcome",
        f"if({is_accepted_load}, coalesce(total_laps, 0), NULL) AS total_laps",
        "coalesce(stored_at_end, false) AS stored_at_end",
    )


def compact_session_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy the current sessions into a new store, dropping superseded and deleted rows.

    Returns each session's `stored_rows` and `kept_rows`, per `part` of the store. The source store
    is not modified. Without `store_dir`, one is first built and reloaded with the revised sessions.
    """
    source = _open_session_store(spark, store_dir)
    target = _open_session_store(spark, output_dir)
    if target.catalog.next_version():
        raise ValueError(f"{target.path} already holds a store")
    if not store_dir:
        reload_revised_sessions(spark, data_dir, source.path)
    tagged_dfs = []
    for name, part in source.parts.items():
        compacted_df = target.parts[name].write(source.read(name), 0)
        for df, is_kept in ((part.read(), False), (compacted_df, True)):
            tagged_dfs.append(
                df.selectExpr(
                    *SESSION_KEYS, f"'{name}' AS part", f"{is_kept} AS is_kept"
                )
            )
    target.commit(0, source.catalog.read())
    count_exprs = (
        "count_if(NOT is_kept) AS stored_rows",
        "count_if(is_kept) AS kept_rows",
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*SESSION_KEYS, "part")
        .agg(*map(expr, count_exprs))
    )


def answer_from_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Serve history, stint, head-to-head and pit requests using only the session store.

    With `store_dir`, only the two request tables are read from `data_dir`, and the store is not
    modified. Without it, a store is first built from the session commands. Invalid pit requests
    are written to `output_dir/quarantine` with their rule violations.
    """
    tables = Tables(spark, data_dir)
    store = _open_session_store(spark, store_dir)
    if not store_dir:
        apply_session_commands(spark, data_dir, store.path)
    view_requests = tables.read("view_requests")
    pit_requests = tables.read("pit_requests")
    output_path = resolve_output_folder(spark, output_dir, "answer_from_store")
    quarantine(pit_requests, requests.PIT_RULES, output_path)

    valid_pit_requests = requests.filter_valid_requests(
        pit_requests, requests.PIT_RULES
    )
    sessions = materialize(
        view_requests.select(*SESSION_KEYS)
        .union(valid_pit_requests.select(*SESSION_KEYS))
        .distinct()
    )
    stored_tables = {name: store.read(name, sessions) for name in store.parts}
    return answer_requests(
        view_requests, valid_pit_requests, store.catalog.read(), **stored_tables
    )


def merge_lap_revisions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge corrected, added and withdrawn laps into the stored lap table and return active laps.

    Each run upserts only new or changed laps. Laps and revisions may arrive in any batches and in
    any order; a revision may even arrive before its lap.
    """
    tables = Tables(spark, data_dir)
    table_path = resolve_output_folder(spark, store_dir, "lap_table")
    table = KeyedTable(spark, table_path, revisions.REVISABLE_SCHEMA, LAP_KEYS)
    published_laps = tables.laps(*revisions.REVISED_COLUMNS, "is_accurate")
    table.upsert(
        table.next_version(),
        revisions.build_new_lap_upserts(table.read(), published_laps),
    )
    revision_upserts = revisions.build_revision_upserts(
        table.read(), tables.read("lap_revisions")
    )
    table.upsert(table.next_version(), revision_upserts)
    return revisions.get_active_laps(table.read())


def _open_session_store(spark: SparkSession, store_dir: str | None) -> SessionStore:
    return SessionStore(spark, resolve_output_folder(spark, store_dir, "session_store"))
