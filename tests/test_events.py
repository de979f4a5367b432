"""Device-event parsing against a brute-force Python reading of the same rules."""

import datetime as dt
import json
import re

from mercato.functions.events import EVENT_COLUMNS, parse_event_fields

# Bodies made up for the test, covering each acceptance rule and rejection reason.
BODIES = [
    '{"event_id": 1, "device_id": "D000001", "event_type": "Login", "event_timestamp": "2026-01-01 10:00:00", "event_details": "ok"}',
    '{"event_id": "42", "device_id": "D000002", "event_type": " error", "event_timestamp": "2026-01-01T10:00:00"}',
    '{"event_id": "0042", "event_timestamp": null, "device_id": null}',
    '{"event_id": "12x", "event_timestamp": "2026-01-01 10:00:00"}',
    '{"event_id": 1e40}',
    '{"event_id": 1.5}',
    '{"event_id": -7, "event_timestamp": "2026-02-30 10:00:00"}',
    '{"event_id": 99999999999999999999}',
    '{"event_id": 9223372036854775807}',
    '{"event_id": "9223372036854775808"}',
    '{"event_id": 3, "event_timestamp": "31/12/2026 10:00"}',
    '{"event_id": 3, "event_timestamp": ""}',
    '{"event_id": 3, "event_timestamp": "yesterday"}',
    '{"event_id": 3, "event_timestamp": 1767261600}',
    '{"event_id": 3, "device_id": 42}',
    '{"event_id": 3, "event_details": {"nested": true}}',
    '{"event_id": 3, "event_type": ["Login"]}',
    '{"event_id": 5, "device_id": "D000005", "firmware": "1.2", "event_details": "Détails ünïcode"}',
    '{"event_id": 6, "device_id": "D0000',
    '[{"event_id": 7}]',
    '"just text"',
    'null',
    '',
    '{}',
]


def expected(body):
    """The acceptance rules, read literally, with the standard JSON module."""
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed", {}
    if not isinstance(obj, dict):
        return "malformed", {}
    out = {}
    eid = obj.get("event_id")
    if isinstance(eid, bool):
        eid = "bad"
    if isinstance(eid, int) and -2 ** 63 <= eid < 2 ** 63:
        out["event_id"] = eid
    elif isinstance(eid, str) and re.fullmatch(r"[0-9]+", eid) and int(eid) < 2 ** 63:
        out["event_id"] = int(eid)
    elif eid is not None:
        return "bad_event_id", {}
    ts = obj.get("event_timestamp")
    if isinstance(ts, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}", ts):
        try:
            out["event_timestamp"] = dt.datetime.fromisoformat(ts.replace("T", " "))
        except ValueError:
            return "bad_timestamp", {}
    elif ts is not None:
        return "bad_timestamp", {}
    for key in ("device_id", "event_type", "event_details"):
        v = obj.get(key)
        if v is not None and not isinstance(v, str):
            return "bad_field", {}
        out[key] = v
    return None, out


def test_parse_matches_brute_force(spark):
    files = spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(BODIES)], "file_path string, body string")
    rows = {r.file_path: r for r in parse_event_fields(files).collect()}
    for i, body in enumerate(BODIES):
        reason, fields = expected(body)
        row = rows[f"f{i}"]
        assert row.reject_reason == reason, (body, row.reject_reason, reason)
        if reason is None:
            for c in EVENT_COLUMNS:
                assert getattr(row, c) == fields.get(c), (body, c)


def test_dirty_event_files_reasons_cover_every_file(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.01/device_event_files.parquet")
    parsed = parse_event_fields(files)
    assert parsed.count() == files.count()
    for r in parsed.select("body", "reject_reason").collect():
        assert expected(r.body)[0] == r.reject_reason, r.body
