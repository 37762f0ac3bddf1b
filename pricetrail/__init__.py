"""Retail price analytics on Spark: build price history, alerts and forecasts from collected offers."""

__version__ = "0.1.0"
