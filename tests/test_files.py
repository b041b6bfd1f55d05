"""Tests for text input and output. The malformed JSON and advisor replies are synthetic."""

import json

import pytest

from stintlab.operators.advisor import parse_decisions
from stintlab.plans import requests
from stintlab.plans.requests_sql import VALIDATE_REQUESTS_SQL
from tests.support import create_df, run_sql


def test_reply_must_be_single_json_object_matching_schema(spark):
    reply = '{"decision": "GO", "confidence": 1, "reasoning": "", "laps_to_wait": 2.5}'
    valid = [reply, f"\n {reply}\t", reply.replace("{", '{"decision": 1, ')]
    invalid = [
        *(
            f"{reply} ok",
            f"{reply}]",
            f"[{reply}]",
            f"{reply},{reply}",
            f"```{reply}```",
            reply[:-1],
        ),
        *(
            reply.replace('"', "'"),
            reply.replace(": 1,", ': "1",'),
            reply.replace('"GO"', "7"),
        ),
        *(reply.replace("decision", "Decision"), reply.replace("2.5", "NaN"), "", None),
    ]
    rows = [(n, 1, body) for n, body in enumerate(valid + invalid)]
    parsed_df = parse_decisions(
        create_df(spark, "reply_id int, state_id int, body string", *rows)
    )
    accepted = sorted(parsed_df.filter("problem IS NULL").collect())
    assert accepted == [(n, 1, None, "GO", None, None, 1.0) for n in range(len(valid))]


def test_invalid_requests_are_quarantined_with_violations(spark, odd_data, tmp_path):
    invalid = run_sql(
        f"SELECT * FROM ({VALIDATE_REQUESTS_SQL}) WHERE NOT valid", odd_data
    )
    expected = sorted(
        (r["source"], r["request_id"], r["violations"]) for r in invalid.to_pylist()
    )
    requests.validate_requests(spark, odd_data, str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "requests" / "outcome=quarantined"))
    assert (
        sorted(written.select("source", "request_id", "violations").collect())
        == expected
    )

    requests.undercut_evidence(spark, odd_data, str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "request_id", "violations"
    )
    assert (
        sorted(written.collect())
        == [row[1:] for row in expected if row[0] == "undercut"]
        != []
    )
