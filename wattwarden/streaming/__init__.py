"""Structured Streaming jobs. Each ``start_*`` function returns a `RunningJob` that can be stopped and
restarted on the same output without losing or double-counting rows.
"""
