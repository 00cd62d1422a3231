"""Health classifiers of one reading, as Column expressions.

All interval bounds are inclusive: a value on a bound is inside the interval.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def battery_health(voltage: Column | str = "battery_voltage", temperature: Column | str = "battery_temperature") -> Column:
    """CRITICAL below 7.0 V or outside [-10, 55] C; DEGRADED below 7.4 V or outside [0, 45] C; else HEALTHY."""
    v, t = _col(voltage), _col(temperature)
    return (
        F.when((v < 7.0) | ~t.between(-10.0, 55.0), F.lit("CRITICAL"))
        .when((v < 7.4) | ~t.between(0.0, 45.0), F.lit("DEGRADED"))
        .otherwise(F.lit("HEALTHY"))
    )


def thermal_status(cpu: Column | str = "cpu_temperature") -> Column:
    """CRITICAL from 90 C, HOT from 75 C, else NOMINAL."""
    c = _col(cpu)
    return F.when(c >= 90.0, F.lit("CRITICAL")).when(c >= 75.0, F.lit("HOT")).otherwise(F.lit("NOMINAL"))


def signal_quality(signal: Column | str = "signal_strength_db") -> Column:
    """LOST below -125 dB, WEAK below -105 dB, else GOOD."""
    s = _col(signal)
    return F.when(s < -125.0, F.lit("LOST")).when(s < -105.0, F.lit("WEAK")).otherwise(F.lit("GOOD"))


def attitude_stable(error: Column | str = "attitude_error_deg") -> Column:
    """True exactly when the pointing error is below 5 degrees."""
    return _col(error) < 5.0
