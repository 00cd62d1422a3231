"""groundtrack: spacecraft telemetry quality and fleet analytics on Spark."""

__version__ = "0.1.0"
