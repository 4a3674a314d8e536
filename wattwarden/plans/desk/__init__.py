"""Operator- and consumer-facing datasets: alerts, logs, fault reports, portal and inspections."""
