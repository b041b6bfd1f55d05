"""Declared schemas of the input tables.

Columns ending in `_ms` are integer milliseconds, and `clock_ms` is the session clock. Temperatures
are in degrees Celsius. Both NaN and null represent missing values.
"""

SCHEMAS = {
    "race_sessions": """
        session_id bigint, event_id bigint, season int, event_name string, session_name string,
        circuit string, start_time timestamp_ntz, scheduled_laps int""",
    "laps": """
        session_id bigint, driver string, lap_number int, clock_ms bigint, lap_time_ms bigint,
        stint int, compound string, tire_age int, track_status string, is_personal_best boolean,
        is_accurate boolean, pit_in_ms bigint, speed_trap double, published_at timestamp_ntz""",
    "weather": """
        session_id bigint, clock_ms bigint, air_temp double, humidity double, pressure double,
        rainfall boolean, track_temp double, wind_direction int, wind_speed double""",
    "car_samples": """
        session_id bigint, driver string, clock_ms bigint, speed double, rpm double, gear int,
        throttle double, brake boolean, drs int""",
    "lap_revisions": """
        revision_id bigint, session_id bigint, driver string, lap_number int,
        revised_at timestamp_ntz, withdrawn boolean, clock_ms bigint, lap_time_ms bigint,
        stint int, compound string, tire_age int""",
    "session_commands": """
        command_id bigint, session_id bigint, action string, force_reload boolean,
        issued_at timestamp_ntz""",
    "session_files": """
        file_id bigint, folder string, file_name string, written_at timestamp_ntz,
        content string""",
    "race_states": """
        state_id bigint, session_id bigint, driver string, captured_at timestamp_ntz,
        current_lap int, total_laps int, position int, gap_ahead double, gap_behind double,
        conditions string,
        tire struct<compound: string, age: int, degradation_rate: double,
                    temperatures: array<double>>,
        fuel struct<current_fuel_kg: double, fuel_per_lap_kg: double,
                    laps_remaining_on_fuel: int>,
        rivals array<struct<driver: string, position: int, tire_compound: string, tire_age: int,
                            gap_to_us: double, last_pit_lap: int>>,
        race_control struct<safety_car: boolean, virtual_safety_car: boolean, red_flag: boolean,
                            yellow_flags: array<string>, drs_enabled: boolean,
                            incidents: array<string>>,
        pit_score double""",
    "advisor_replies": """
        reply_id bigint, state_id bigint, kind string, replied_at timestamp_ntz, body string""",
    "pit_requests": """
        request_id bigint, session_id bigint, driver string, current_lap int, total_laps int,
        current_compound string, tire_age int, track_temp double, air_temp double,
        race_context string, requested_at timestamp_ntz""",
    "undercut_requests": """
        request_id bigint, session_id bigint, driver string, driver_ahead string,
        gap_seconds double, your_tire_age int, their_tire_age int, requested_at timestamp_ntz""",
    "view_requests": """
        request_id bigint, kind string, session_id bigint, driver string, other_driver string,
        start_lap int, end_lap int, stint int, current_lap int, requested_at timestamp_ntz""",
}
