"""Retail sales forecasting for many stores and items at once, on Apache Spark."""

__version__ = "0.1.0"
