"""Starweave: business recommendations from star ratings, built on PySpark."""

__version__ = "0.1.0"
