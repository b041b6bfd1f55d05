"""Test helpers for building small inputs and comparing results."""

import math
import re
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintlab.plans.requests_sql import PIT_REQUEST_EVIDENCE_SQL
from stintlab.sources.schemas import SCHEMAS
from stintlab.sources.workspace import create_small_df

NOON = datetime(2024, 5, 1, 12)
REQUESTS_SQL = f"""
SELECT *, replace(season || '_' || event_name, ' ', '_') AS race, current_compound AS compound
FROM ({PIT_REQUEST_EVIDENCE_SQL}) JOIN pit_requests USING (request_id)
LEFT JOIN race_sessions USING (session_id)
"""


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema; omitted columns are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def append_input_file(data_dir: Path, name: str, rows: pa.Table | list[dict]) -> None:
    """Append a Parquet file to an input table."""
    table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet")


def create_df(spark, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples. The schema must not contain nested types."""
    names = [column.split()[0] for column in schema.split(",")]
    return create_small_df(spark, [dict(zip(names, row)) for row in rows], schema)


def lap(
    session_id: int, driver: str, number: int, time_ms: int | None, **overrides
) -> dict:
    """Build a lap record, defaulting to an accurate first-stint lap on soft tires."""
    key = {"session_id": session_id, "driver": driver, "lap_number": number}
    tire = {"stint": 1, "compound": "SOFT", "tire_age": number, "is_accurate": True}
    timing = {"lap_time_ms": time_ms, "clock_ms": number * 90_000, "published_at": NOON}
    return key | tire | timing | overrides


def session(session_id: int, name: str = "Race") -> dict:
    """Build a session record for a synthetic event."""
    event = {
        "event_id": 1,
        "season": 2024,
        "event_name": "Tëst Trophy",
        "circuit": "Test Ring",
    }
    return event | {"session_id": session_id, "session_name": name, "start_time": NOON}


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the physical plan of `df` whose input includes `column`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return sum(
        f"{column}#" in inputs
        for inputs in re.findall(r"\) Exchange\s+(Input.*)", plan)
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Set Spark config values for the duration of a block and unset them on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def most_tasks(spark, limit: int):
    """Assert that a block runs at least one Spark job and no stage exceeds `limit` tasks."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= limit


def record_writes(monkeypatch) -> dict[str, str]:
    """Return a dict that captures the optimized plan of each later Parquet write, keyed by path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **kwargs):
        plans[path] = writer._df._jdf.queryExecution().optimizedPlan().toString()
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.register(
                name, pq.read_table(path) if path.exists() else arrow_table(name, [])
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `result` has the same columns, types and rows as the query, in any row order."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    flat_cols = [
        field.name for field in actual.schema if not pa.types.is_list(field.type)
    ]
    assert (
        actual.select(flat_cols).schema.types == expected.select(flat_cols).schema.types
    )
    assert actual.num_rows == expected.num_rows
    order = [
        (name, "ascending")
        for name in flat_cols
        if not pa.types.is_floating(actual[name].type)
    ]
    for got, wanted in zip(
        actual.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        assert _is_close(
            list(got.values()), list(wanted.values())
        ), f"{got} != {wanted}"


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC from two pandas Series using the Mann-Whitney U statistic."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / negatives


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
