"""A live table of each car's latest strategy decision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from stintlab.keys import DRIVER_KEYS
from stintlab.operators.decisions import with_decision
from stintlab.sources.versioned import KeyedTable
from stintlab.streaming.view import LiveView

_DECISION_COLUMNS = ["state_id", "current_lap", "decision", "target_tire", "confidence"]
_BOARD_SCHEMA = """
    session_id bigint, driver string, state_id bigint, current_lap int, decision string,
    target_tire string, confidence double, states bigint, pit_calls bigint,
    first_pit_call_lap int"""


class StrategyBoard(LiveView):
    """Maintains the strategy board from a stream of race states.

    Decisions are computed before any shuffle. The state store then holds only the IDs needed for
    deduplication and one running aggregate per car.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._board = KeyedTable(spark, f"{folder}/board", _BOARD_SCHEMA, DRIVER_KEYS)

    def prepare(self, states: DataFrame) -> DataFrame:
        decisions = with_decision(states).select(
            *DRIVER_KEYS, "captured_at", *_DECISION_COLUMNS
        )
        is_pit_call = col("decision") == "PIT_NOW"
        return (
            decisions.dropDuplicates(["state_id"])
            .groupBy(*DRIVER_KEYS)
            .agg(
                F.max(struct("captured_at", *_DECISION_COLUMNS)).alias("latest"),
                count("*").alias("states"),
                count_if(is_pit_call).alias("pit_calls"),
                F.min(when(is_pit_call, col("current_lap"))).alias(
                    "first_pit_call_lap"
                ),
            )
        )

    def update(self, batch: DataFrame, version: int) -> None:
        self._board.upsert(version, batch.select("*", "latest.*"))

    def read(self) -> DataFrame:
        return self._board.read()
