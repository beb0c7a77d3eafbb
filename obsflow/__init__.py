"""Collect, load and analyse land and sea weather observations on Apache Spark."""

__version__ = "0.1.0"
