"""Failure analytics for hardware manufacturing, on Spark.

Joins build, lab-test, burn-in and field-return records to find failure trends, rank likely root
causes and model unit lifetimes.
"""

from faultlens.sources.tables import Tables

__all__ = ["Tables"]
