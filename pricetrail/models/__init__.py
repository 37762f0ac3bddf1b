"""Forecasting and other models trained on warehouse data. Training passes over the data run on Spark."""
