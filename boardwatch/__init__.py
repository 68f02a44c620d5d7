"""Spark jobs that process online chess games from a live feed into a dashboard."""

__version__ = "0.1.0"
