"""Conversion-funnel and A/B-test analytics on PySpark."""

__version__ = "0.1.0"
