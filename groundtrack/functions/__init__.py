"""Column -> Column building blocks shared by the operators."""

from groundtrack.functions.health import attitude_stable, battery_health, signal_quality, thermal_status
from groundtrack.functions.timecols import days_since, seconds_between, utc_date, utc_hour

__all__ = [
    "attitude_stable",
    "battery_health",
    "days_since",
    "seconds_between",
    "signal_quality",
    "thermal_status",
    "utc_date",
    "utc_hour",
]
