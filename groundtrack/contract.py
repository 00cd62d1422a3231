"""The reading contract: field names, types, bounds and default rules.

Everything here is plain data so the operators can serve any sensor table
with the same shape; the values are the defaults of the spacecraft feed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import types as T

# Contract field order. It decides which error a line reports first.
SATELLITE_ID = "satellite_id"
TIMESTAMP = "timestamp"
OPERATING_MODE = "operating_mode"

# Inclusive (low, high) bounds of the nine numeric reading fields, in contract order.
NUMERIC_BOUNDS: dict[str, tuple[float, float]] = {
    "battery_voltage": (0.0, 20.0),
    "battery_temperature": (-80.0, 120.0),
    "solar_panel_current": (0.0, 20.0),
    "cpu_temperature": (-80.0, 150.0),
    "attitude_error_deg": (0.0, 180.0),
    "angular_velocity": (0.0, 30.0),
    "signal_strength_db": (-180.0, 0.0),
    "latitude": (-90.0, 90.0),
    "longitude": (-180.0, 180.0),
}

# The five accepted operating modes, exact and case-sensitive.
OPERATING_MODES = ("NOMINAL", "SAFE", "CHARGING", "COMMUNICATION", "MANEUVER")

# The twelve reading fields in contract order.
READING_FIELDS = (
    SATELLITE_ID,
    TIMESTAMP,
    "battery_voltage",
    "battery_temperature",
    "solar_panel_current",
    "cpu_temperature",
    "attitude_error_deg",
    "angular_velocity",
    "signal_strength_db",
    OPERATING_MODE,
    "latitude",
    "longitude",
)

NUMERIC_FIELDS = tuple(f for f in READING_FIELDS if f in NUMERIC_BOUNDS)

# Satellite ids: "SAT-" and exactly three Unicode decimal digits, whole string.
SATELLITE_ID_PATTERN = r"\ASAT-\p{Nd}{3}\z"

HEALTH_COLUMNS = ("battery_health", "thermal_status", "signal_quality", "attitude_stable")

# Start of the mission clock used by trend fits and synthetic tables.
EPOCH = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _reading_struct_fields() -> list[T.StructField]:
    fields = []
    for name in READING_FIELDS:
        if name in (SATELLITE_ID, OPERATING_MODE):
            fields.append(T.StructField(name, T.StringType()))
        elif name == TIMESTAMP:
            fields.append(T.StructField(name, T.TimestampType()))
        else:
            fields.append(T.StructField(name, T.DoubleType()))
    return fields


READING_SCHEMA = T.StructType(_reading_struct_fields())
STORED_SCHEMA = T.StructType(_reading_struct_fields() + [T.StructField("loaded_at", T.TimestampType())])
LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]
)
ANOMALY_SCHEMA = T.StructType(
    [
        T.StructField("satellite_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("direction", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    """One strict threshold rule: a reading violates it when `metric direction threshold`."""

    metric: str
    direction: str
    threshold: float

    def __post_init__(self) -> None:
        if self.direction not in (">", "<"):
            raise ValueError(f"direction must be '>' or '<', got {self.direction!r}")
        if self.metric not in NUMERIC_BOUNDS:
            raise ValueError(f"unknown numeric metric {self.metric!r}")


# The standard detector: CPU > 85, voltage < 7.1, attitude > 5, signal < -120.
DEFAULT_RULES = (
    Rule("cpu_temperature", ">", 85.0),
    Rule("battery_voltage", "<", 7.1),
    Rule("attitude_error_deg", ">", 5.0),
    Rule("signal_strength_db", "<", -120.0),
)
