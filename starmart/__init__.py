"""Starmart: a multichannel retail sales warehouse on Apache Spark."""

__version__ = "0.1.0"
