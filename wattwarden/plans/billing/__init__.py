"""Compute bills from meter register reads and build the monthly statement history."""
