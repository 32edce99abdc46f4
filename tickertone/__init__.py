"""Batch and streaming market signals from quotes and news headlines, built on Spark."""

__version__ = "0.1.0"
