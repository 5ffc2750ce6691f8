"""Structured Streaming jobs for incoming test runs and burn-in telemetry.

Each job processes the files added since its last run, updates its tables and stops, so it can be
scheduled at any frequency. Records arrive days or weeks late and must all be counted, so by default
no job sets a watermark and state grows with the data. If the maximum delay is known, pass it as
``lateness``, such as "60 days": older state is then evicted and rows arriving later are dropped.
"""
