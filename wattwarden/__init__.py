"""Electricity-meter analytics on Apache Spark: theft detection, billing, alerts and fault handling."""

__version__ = "0.1.0"
