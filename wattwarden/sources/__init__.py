"""Data sources and sinks: stored tables, consumption exports and job outputs."""
