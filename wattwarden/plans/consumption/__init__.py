"""Consumption export analyses: profiling, features, anomaly detection, theft variants and class balancing."""
