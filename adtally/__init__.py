"""Advertising analytics on Spark: from CSV exports to a warehouse, reports, rollups and models."""

__version__ = "0.1.0"
