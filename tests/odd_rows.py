"""Edge-case rows covering boundary values, ties, gaps, duplicates, nulls and malformed text.

All rows are synthetic, including the corrupted files and advisor replies.
"""

from tests.support import NOON, lap, session

NAN = float("nan")
RACE, CANCELLED, UNLISTED = 1, 2, 3

_EDGE_TIMES = [
    70_000,
    70_001,
    110_000,
    119_999,
    120_000,
    0,
    -1,
    None,
    90_000,
    90_500,
    91_001,
]
_LAPS = [
    *(lap(RACE, "EDG", n, time) for n, time in enumerate(_EDGE_TIMES, start=1)),
    *(
        lap(RACE, driver, n, 90_000 + 300 * n)
        for driver in ("TIE", "tie")
        for n in range(1, 15)
    ),
    *(
        lap(RACE, "OLD", n, 91_000 - 80 * n, tire_age=n + 9, clock_ms=n * 89_000)
        for n in range(1, 9)
    ),
    *(
        lap(RACE, "GAP", n, 90_000 + n, stint=None, clock_ms=None)
        for n in (1, 2, 9, 10)
    ),
    *(
        lap(RACE, "ÅSA", n, 90_000 + 400 * n, compound="MEDIUM ", tire_age=None)
        for n in range(1, 7)
    ),
    *(lap(UNLISTED, "ONE", n, 95_000 + 500 * n, compound="nan") for n in range(1, 6)),
]
_WEATHER = [
    {"session_id": RACE, "clock_ms": 60_000, "track_temp": 30.5, "air_temp": NAN},
    {"session_id": RACE, "clock_ms": 120_000, "track_temp": None, "air_temp": 21.0},
    {"session_id": RACE, "clock_ms": 450_000, "track_temp": 0.0, "air_temp": 22.0},
]
_REVISIONS = [
    {"revision_id": 2, "driver": "TIE", "lap_number": 14, "withdrawn": True},
    {
        "revision_id": 1,
        "driver": "TIE",
        "lap_number": 14,
        "withdrawn": False,
        "lap_time_ms": 1,
    },
    {
        "revision_id": 3,
        "driver": "NEW",
        "lap_number": 1,
        "withdrawn": False,
        "stint": 1,
    },
    {"revision_id": 4, "driver": "ÅSA", "lap_number": 6, "withdrawn": False},
]
_RIVALS = [
    {"driver": "SELF", "position": 3, "tire_age": 40, "gap_to_us": 1.0},
    {"driver": "ZERO", "position": 2, "tire_age": 40, "gap_to_us": 0.0},
    {"driver": "NAN", "position": 1, "tire_age": 40, "gap_to_us": NAN},
    {"driver": "FAR", "position": None, "tire_age": 24, "gap_to_us": 15.0},
    {"driver": "AFAR", "position": 1, "tire_age": 40, "gap_to_us": 15.0},
    {"driver": "BACK", "position": 4, "tire_age": 12, "gap_to_us": -10.0},
]
_WORN_TIRE = {
    "compound": "MEDIUM",
    "age": 18,
    "degradation_rate": NAN,
    "temperatures": [NAN, None],
}
_STATES = [
    {"state_id": 1},
    {
        "state_id": 2,
        "position": 3,
        "tire": _WORN_TIRE,
        "rivals": _RIVALS,
        "pit_score": 0.3,
    },
    {
        "state_id": 3,
        "total_laps": 0,
        "tire": _WORN_TIRE,
        "rivals": [],
        "pit_score": NAN,
    },
]
_BASE_REQUEST = {"session_id": RACE, "driver": "TIE", "requested_at": NOON}
_PIT_REQUEST_FIELDS = {
    "current_lap": 13,
    "total_laps": 16,
    "current_compound": "SOFT",
    "tire_age": 0,
}
_WARM_WEATHER = {"track_temp": 30.0, "air_temp": 20.0}

EDGE_CASE_ROWS = {
    "race_sessions": [session(RACE), session(CANCELLED, "Practice 1")],
    "laps": _LAPS + _LAPS[::3],
    "weather": _WEATHER + _WEATHER[:1],
    "car_samples": [
        {
            "session_id": RACE,
            "driver": "TIE",
            "clock_ms": clock,
            "speed": speed,
            "throttle": 104.0,
        }
        for clock, speed in [
            (89_500, 200.0),
            (89_500, 200.0),
            (90_000, NAN),
            (10**9, 1.0),
        ]
    ],
    "lap_revisions": [
        {"session_id": RACE, "revised_at": NOON} | row for row in _REVISIONS * 2
    ],
    "session_commands": [
        {"command_id": n, "session_id": session_id, "action": action, "issued_at": NOON}
        for n, (session_id, action) in enumerate(
            [
                (RACE, "load"),
                (RACE, "delete"),
                (CANCELLED, "load"),
                (None, "load"),
                (RACE, "LOAD"),
            ]
        )
    ],
    "session_files": [
        {
            "file_id": n,
            "folder": folder,
            "file_name": "lap_times.csv",
            "written_at": NOON,
        }
        | fields
        for n, (folder, fields) in enumerate(
            [
                ("emptied", {"content": "Driver\nAAA\n"}),
                ("emptied", {"content": None}),
                (
                    "ragged",
                    {"content": "LapNumber,Driver\r\n7.0, A\r\n\r\n1,2,3\r\n7.5,"},
                ),
            ]
        )
    ],
    "race_states": [
        {"session_id": RACE, "driver": "TIE", "captured_at": NOON, "current_lap": 7}
        | row
        for row in _STATES * 2
    ],
    "advisor_replies": [
        {"reply_id": n, "state_id": 2, "kind": kind, "replied_at": NOON, "body": body}
        for n, (kind, body) in enumerate(
            [
                ("advice", "Laps 9, overlap 3, FP1234567890, PROBABILITY:\n7."),
                ("advice", None),
                ("decision", '{"decision": "A", "confidence": "0.5", "reasoning": ""}'),
            ]
        )
    ],
    "pit_requests": [
        _BASE_REQUEST
        | _PIT_REQUEST_FIELDS
        | _WARM_WEATHER
        | {"request_id": 1, "race_context": "x" * 9000 + " P07"},
        _BASE_REQUEST
        | _PIT_REQUEST_FIELDS
        | _WARM_WEATHER
        | {"request_id": 2, "current_lap": 99},
        _BASE_REQUEST
        | _PIT_REQUEST_FIELDS
        | {"request_id": 3, "track_temp": NAN, "driver": None},
    ],
    "view_requests": [
        _BASE_REQUEST
        | {"request_id": 1, "kind": "compare", "driver": "GAP", "other_driver": "TIE"},
        _BASE_REQUEST | {"request_id": 2, "kind": "compare", "other_driver": "TIE"},
        _BASE_REQUEST
        | {"request_id": 3, "kind": "history", "start_lap": -1, "end_lap": 0},
    ],
}
