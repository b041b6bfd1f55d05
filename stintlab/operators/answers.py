"""Build one response row per request, of any kind, from the processed tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct

from stintlab.keys import DRIVER_KEYS, SESSION_KEYS
from stintlab.operators import lookups
from stintlab.operators.requests import with_pit_evidence
from stintlab.operators.skew import join_requests, bloom_prefilter

VIEW_KINDS = ("history", "stint", "compare")
_REQUEST_KEY = ["kind", "request_id"]
_LAP_LIST_COLUMNS = {
    "lap_numbers": "lap_number",
    "lap_times_s": "lap_time_s",
    "track_temps": "track_temp",
}
_STINT_LIST_COLUMNS = {
    "stint_numbers": "stint",
    "degradations": "degradation_per_lap_s",
}


def answer_requests(
    view_requests: DataFrame,
    pit_requests: DataFrame,
    loaded_sessions: DataFrame,
    laps: DataFrame,
    stints: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Return a response for each view request in `VIEW_KINDS` and each valid pit request.

    Each row has the result columns for its kind. `status` is 'ok' if the processed `laps`, `stints`
    and `windows` yield a result. Otherwise it is 'no_data' if the session is in `loaded_sessions`,
    or 'not_loaded' if it is not.
    """
    history, stint, compare = (
        view_requests.filter(col("kind") == kind) for kind in VIEW_KINDS
    )
    matched_laps = lookups.get_requested_laps(
        history, bloom_prefilter(laps, history, DRIVER_KEYS)
    )
    matched_stints = lookups.get_requested_stints(
        stint, bloom_prefilter(stints, stint, DRIVER_KEYS)
    )
    results_by_kind = {
        "history": _collect_sorted_lists(matched_laps, _LAP_LIST_COLUMNS),
        "stint": _collect_sorted_lists(matched_stints, _STINT_LIST_COLUMNS),
        "compare": lookups.compare_driver_pace(compare, laps).select(
            "request_id", "avg_1", "avg_2", "best_1", "best_2"
        ),
        "pit": with_pit_evidence(
            pit_requests, bloom_prefilter(laps, pit_requests, DRIVER_KEYS), windows
        )
        .filter("status = 'ok'")
        .select("request_id", "last_lap_s", "trend", "window_start", "window_end"),
    }
    result_dfs = [
        df.selectExpr(f"'{kind}' AS kind", "'ok' AS status", "*")
        for kind, df in results_by_kind.items()
    ]
    results = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )

    requests = view_requests.filter(col("kind").isin(*VIEW_KINDS)).select(
        *_REQUEST_KEY, *SESSION_KEYS
    )
    requests = requests.union(
        pit_requests.select(lit("pit"), "request_id", *SESSION_KEYS)
    )
    fallbacks = loaded_sessions.selectExpr(*SESSION_KEYS, "'no_data' AS fallback")
    return (
        join_requests(requests, fallbacks, SESSION_KEYS, "left")
        .join(results, _REQUEST_KEY, "left")
        .withColumn("status", coalesce("status", "fallback", lit("not_loaded")))
        .select(
            *_REQUEST_KEY,
            *(name for name in results.columns if name not in _REQUEST_KEY),
        )
    )


def _collect_sorted_lists(df: DataFrame, list_cols: dict[str, str]) -> DataFrame:
    """Collect columns into arrays per request, sorted by the first column and preserving nulls."""
    sorted_structs = sort_array(collect_list(struct(*list_cols.values())))
    return df.groupBy("request_id").agg(
        *(sorted_structs[c].alias(name) for name, c in list_cols.items())
    )
