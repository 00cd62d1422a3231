"""The health classes and default anomaly rules as functions for SQL text.

Spark replaces a call by the function's expression while it plans, so SQL runs
like the same expression written out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from groundtrack.contract import DEFAULT_RULES

# Name: (parameters, result type, expression). All interval bounds are inclusive.
HEALTH_FUNCTIONS = {
    "battery_health": (
        "voltage DOUBLE, temperature DOUBLE",
        "STRING",
        """CASE WHEN voltage < 7.0D OR temperature NOT BETWEEN -10.0D AND 55.0D THEN 'CRITICAL'
                WHEN voltage < 7.4D OR temperature NOT BETWEEN 0.0D AND 45.0D THEN 'DEGRADED'
                ELSE 'HEALTHY' END""",
    ),
    "thermal_status": (
        "cpu DOUBLE",
        "STRING",
        "CASE WHEN cpu >= 90.0D THEN 'CRITICAL' WHEN cpu >= 75.0D THEN 'HOT' ELSE 'NOMINAL' END",
    ),
    "signal_quality": (
        "signal DOUBLE",
        "STRING",
        "CASE WHEN signal < -125.0D THEN 'LOST' WHEN signal < -105.0D THEN 'WEAK' ELSE 'GOOD' END",
    ),
    "attitude_stable": ("error_deg DOUBLE", "BOOLEAN", "error_deg < 5.0D"),
}


def _rule_functions() -> dict[str, tuple[str, str, str]]:
    """``broken_rules`` lists the metrics that break a default rule; ``is_anomalous`` tells whether any does."""
    metrics = list(dict.fromkeys(rule.metric for rule in DEFAULT_RULES))
    parameters = ", ".join(f"{metric} DOUBLE" for metric in metrics)
    broken = [f"{rule.metric} {rule.direction} {rule.threshold!r}D" for rule in DEFAULT_RULES]
    names = ", ".join(f"CASE WHEN {test} THEN '{rule.metric}' END" for test, rule in zip(broken, DEFAULT_RULES))
    return {
        "broken_rules": (parameters, "ARRAY<STRING>", f"array_compact(array({names}))"),
        "is_anomalous": (parameters, "BOOLEAN", f"coalesce({' OR '.join(broken)}, false)"),
    }


FUNCTIONS = HEALTH_FUNCTIONS | _rule_functions()


def register(spark: SparkSession) -> None:
    """Offer the functions to all SQL text of the session."""
    for name, (parameters, result, expression) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {result} RETURN {expression}")
