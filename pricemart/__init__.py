"""Retail fuel price analytics on Spark: from landed feeds to a star schema, reports and models."""

__version__ = "0.1.0"
