"""Apply corrections to previously published laps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from stintlab.keys import LAP_KEYS

REVISED_COLUMNS = ["clock_ms", "lap_time_ms", "stint", "compound", "tire_age"]
_REVISION_ORDER_COLUMNS = ["revised_at", "revision_id"]

# Each lap stores its latest revision, and withdrawn laps are kept as tombstones. This makes
# applying revisions idempotent and order-independent.
REVISABLE_SCHEMA = """
    session_id bigint, driver string, lap_number int, clock_ms bigint, lap_time_ms bigint,
    stint int, compound string, tire_age int, is_accurate boolean, was_published boolean,
    withdrawn boolean, revised_at timestamp_ntz, revision_id bigint"""


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each lap's latest revision by `revised_at`, breaking ties by highest `revision_id`."""
    latest = F.max(struct(*_REVISION_ORDER_COLUMNS, "withdrawn", *REVISED_COLUMNS))
    return (
        revisions.groupBy(*LAP_KEYS)
        .agg(latest.alias("last"))
        .select(*LAP_KEYS, "last.*")
    )


def apply_revisions(
    laps: DataFrame, revisions: DataFrame, keep_copies: bool = False
) -> DataFrame:
    """Return the lap keys and `REVISED_COLUMNS` after applying all revisions.

    With `keep_copies`, deduplication of unrevised laps is deferred to a downstream shuffle.
    """
    latest = get_latest_revisions(revisions)
    originals = laps.select(*LAP_KEYS, *REVISED_COLUMNS)
    unrevised = (originals if keep_copies else originals.distinct()).join(
        latest, LAP_KEYS, "anti"
    )
    return unrevised.unionByName(
        latest.filter("NOT withdrawn").select(*unrevised.columns)
    )


def build_new_lap_upserts(target: DataFrame, laps: DataFrame) -> DataFrame:
    """Build upsert rows for the deduplicated `laps` not yet marked as published in `target`.

    A lap whose revision arrived first keeps the revised values and is marked as published.
    """
    stored = struct(
        "was_published", "withdrawn", *_REVISION_ORDER_COLUMNS, *REVISED_COLUMNS
    ).alias("stored")
    return (
        laps.join(target.select(*LAP_KEYS, stored), LAP_KEYS, "left")
        .filter("stored.was_published IS NOT TRUE")
        .selectExpr(
            *LAP_KEYS,
            *(
                f"if(stored IS NULL, {name}, stored.{name}) AS {name}"
                for name in REVISED_COLUMNS
            ),
            "is_accurate",
            "true AS was_published",
            "stored.withdrawn IS TRUE AS withdrawn",
            *(f"stored.{name}" for name in _REVISION_ORDER_COLUMNS),
        )
    )


def build_revision_upserts(target: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build upsert rows for laps whose latest revision is newer than any stored in `target`."""
    stored = target.select(
        *LAP_KEYS,
        "is_accurate",
        "was_published",
        struct(*_REVISION_ORDER_COLUMNS).alias("stamp"),
    )
    return (
        get_latest_revisions(revisions)
        .join(stored, LAP_KEYS, "left")
        .filter(
            col("stamp.revision_id").isNull()
            | (struct(*_REVISION_ORDER_COLUMNS) > col("stamp"))
        )
        .fillna({"was_published": False})
        .select(*target.columns)
    )


def get_active_laps(revisable_laps: DataFrame) -> DataFrame:
    """Return the laps that are not withdrawn, with their `origin` and latest `revision_id`."""
    origin = (
        when(col("revision_id").isNull(), "original")
        .when(col("was_published"), "updated")
        .otherwise("inserted")
    )
    return revisable_laps.filter("NOT withdrawn").select(
        *LAP_KEYS,
        *REVISED_COLUMNS,
        "is_accurate",
        origin.alias("origin"),
        "revision_id",
    )


def diff_pit_windows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of pit windows, labeling each 'added', 'removed', 'same' or 'moved'."""
    join_keys = ["session_id", "compound"]
    old = before.selectExpr(
        *join_keys, "window_start AS old_start", "window_end AS old_end"
    )
    new = after.selectExpr(
        *join_keys, "window_start AS new_start", "window_end AS new_end"
    )
    change = (
        when(col("old_start").isNull(), "added")
        .when(col("new_start").isNull(), "removed")
        .when(expr("old_start = new_start AND old_end = new_end"), "same")
        .otherwise("moved")
    )
    return old.join(new, join_keys, "full").withColumn("change", change)
