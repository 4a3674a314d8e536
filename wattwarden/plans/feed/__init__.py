"""Batch analyses of the live feed: scorecards, maps, loads, meter state and data quality."""
