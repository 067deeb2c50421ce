"""Yearly panels of trade agreements and applied tariffs, built with Apache Spark."""

__version__ = "0.1.0"
