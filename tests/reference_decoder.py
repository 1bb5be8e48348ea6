"""A plain-Python decoder of event messages, written from the decoding rules.

The tests compare Spark's decoding with it, message by message.
"""

import datetime as dt
import json
import math
import re

TEXT = ["event_id", "machine_id", "status"]
READINGS = ["temperature", "vibration", "energy_kw"]
FIELDS = ["event_id", "machine_id", "timestamp", *READINGS, "status", "production_count"]
ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))?\Z"
)


def parse_timestamp(text):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone, sign, zh, zm = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        offset = dt.timedelta(hours=int(zh), minutes=int(zm))
        local = local - offset if sign == "+" else local + offset
    return local


def decode(value):
    out = dict.fromkeys(FIELDS)
    if value is None:
        return out
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return out
    if not isinstance(obj, dict):
        return out
    for f in TEXT + ["timestamp"]:
        v = obj.get(f)
        if isinstance(v, str):
            out[f] = v
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out[f] = json.dumps(v)
    if out["timestamp"] is not None:
        out["timestamp"] = parse_timestamp(out["timestamp"])
    for f in READINGS:
        v = obj.get(f)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            out[f] = float(v)
    v = obj.get("production_count")
    if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
        out["production_count"] = v
    return out


def is_object(value):
    if value is None:
        return False
    try:
        return isinstance(json.loads(bytes(value).decode("utf-8")), dict)
    except (UnicodeDecodeError, ValueError):
        return False


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
