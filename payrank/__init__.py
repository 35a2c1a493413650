"""Rank accounts in collection by payment probability using Spark."""

__version__ = "0.1.0"
