"""Model registry for comparing training runs and looking up the latest model version."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from stintlab.sources.versioned import VersionedFolder
from stintlab.sources.workspace import create_small_df

ENTRY_SCHEMA = """
    model string, model_version int, registered_at timestamp_ntz, input_rows bigint,
    metrics map<string, double>, location string"""


def new_run_dir(base_dir: str) -> str:
    """Return a unique path under `base_dir/runs` for a training run."""
    return f"{base_dir}/runs/{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


class ModelRegistry:
    """Append-only table of trained models, with one commit per entry."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._entries = VersionedFolder(spark, folder, ENTRY_SCHEMA)

    def entries(self) -> DataFrame:
        """Return all registered models."""
        return self._entries.read().drop("version")

    def latest_location(self, model_name: str) -> str:
        """Return the storage location of a model's latest version."""
        latest_entry = self._newest(model_name)
        if latest_entry is None:
            raise LookupError(f"no model named {model_name!r} is registered")
        return latest_entry.location

    def register(
        self,
        model_name: str,
        location: str,
        metrics: Mapping[str, float | None],
        input_rows: int,
    ) -> DataFrame:
        """Register a fully saved model as the next version of `model_name` and return the entry.

        The entry is first written to the model's folder as metadata.
        """
        latest_entry = self._newest(model_name)
        record = {
            "model": model_name,
            "model_version": latest_entry.model_version + 1 if latest_entry else 1,
            "registered_at": datetime.now(UTC).replace(tzinfo=None),
            "input_rows": input_rows,
            "metrics": list(metrics.items()),
            "location": location,
        }
        entry = create_small_df(self._spark, [record], ENTRY_SCHEMA)
        entry.write.json(f"{location}/metadata", "overwrite")
        return self._entries.write(entry, self._entries.next_version())

    def _newest(self, model_name: str):
        versions = self.entries().filter(col("model") == model_name)
        return versions.orderBy(desc("model_version")).first()
