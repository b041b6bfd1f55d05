"""Tests that opening a store with many buckets does not launch one task per bucket."""

from stintlab.sources.versioned import SESSIONS_PER_BUCKET, VersionedFolder
from tests.support import most_tasks


def test_listing_task_count_does_not_scale_with_bucket_count(spark, tmp_path):
    max_tasks = max(2 * spark.sparkContext.defaultParallelism, 16)
    df = spark.range(3 * max_tasks).selectExpr(
        f"id * {SESSIONS_PER_BUCKET} AS session_id", "id"
    )
    store = VersionedFolder(spark, str(tmp_path), "session_id bigint, id bigint")
    with most_tasks(spark, max_tasks):
        written_df = store.write(df, 0)
        read_df = store.read().drop("version")
    assert sorted(written_df.collect()) == sorted(read_df.collect()) == df.collect()
