"""Tests for quality filters against reference counts and labels. Low-quality samples are synthetic."""

import re

import pyarrow.parquet as pq

from stintlab.llm import jobs


def test_quality_report_agrees_with_labels(spark, data_root):
    labels = pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pylist()
    report_df = jobs.quality_report(spark, str(data_root / "sf0.01"))
    kept_by_doc_id = dict(report_df.select("doc_id", "kept").collect())
    for quality in (0, 1):
        matches = [
            kept_by_doc_id[row["doc_id"]] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert sum(matches) > 0.97 * len(matches)
