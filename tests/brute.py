"""Plain-Python statement of the reading contract, used to cross-check the Spark validator."""

import json
import math
import re
import unicodedata
from datetime import datetime, timezone

FIELDS = [
    "satellite_id", "timestamp", "battery_voltage", "battery_temperature", "solar_panel_current",
    "cpu_temperature", "attitude_error_deg", "angular_velocity", "signal_strength_db",
    "operating_mode", "latitude", "longitude",
]
BOUNDS = {
    "battery_voltage": (0, 20), "battery_temperature": (-80, 120), "solar_panel_current": (0, 20),
    "cpu_temperature": (-80, 150), "attitude_error_deg": (0, 180), "angular_velocity": (0, 30),
    "signal_strength_db": (-180, 0), "latitude": (-90, 90), "longitude": (-180, 180),
}
MODES = ("NOMINAL", "SAFE", "CHARGING", "COMMUNICATION", "MANEUVER")
AS_OF = datetime(2025, 5, 1, tzinfo=timezone.utc)
OFFSET_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"
NAIVE_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def check(text, as_of=AS_OF):
    """(error_field, error_code, parsed) for one stripped line."""
    try:
        value = json.loads(text)
    except ValueError:
        return None, "malformed_json", None
    if not isinstance(value, dict):
        return None, "not_object", None
    out = {}
    for key in FIELDS:
        if key not in value:
            return key, "missing", None
        x = value[key]
        if key == "satellite_id":
            if not isinstance(x, str):
                return key, "type", None
            if not (len(x) == 7 and x.startswith("SAT-") and all(unicodedata.category(c) == "Nd" for c in x[4:])):
                return key, "pattern", None
            out[key] = x
        elif key == "timestamp":
            if isinstance(x, bool) or x is None:
                return key, "type", None
            if isinstance(x, (int, float)):
                if not math.isfinite(x):
                    return key, "type", None
                if x > 1e11:
                    return key, "future_timestamp", None
                t = datetime.fromtimestamp(x, tz=timezone.utc)
            elif isinstance(x, str):
                if re.fullmatch(OFFSET_TS, x):
                    try:
                        t = datetime.fromisoformat(x.replace("Z", "+00:00"))
                    except ValueError:
                        return key, "type", None
                elif re.fullmatch(NAIVE_TS, x):
                    try:
                        datetime.fromisoformat(x)
                    except ValueError:
                        return key, "type", None
                    return key, "naive_timestamp", None
                else:
                    return key, "type", None
            else:
                return key, "type", None
            if t > as_of:
                return key, "future_timestamp", None
            out[key] = t
        elif key == "operating_mode":
            if not isinstance(x, str):
                return key, "type", None
            if x not in MODES:
                return key, "enum", None
            out[key] = x
        else:
            if isinstance(x, bool) or x is None:
                return key, "type", None
            if isinstance(x, (int, float)):
                f = float(x)
            elif isinstance(x, str) and re.fullmatch(DECIMAL, x):
                f = float(x)
            else:
                return key, "type", None
            lo, hi = BOUNDS[key]
            if not (lo <= f <= hi):
                return key, "range", None
            out[key] = f
    for key in value:
        if key not in FIELDS:
            return key, "extra_field", None
    return None, None, out
