"""Retail analytics on PySpark: cleaning, association rules, forecasts, segments and live metrics."""

__version__ = "0.1.0"
