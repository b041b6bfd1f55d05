"""Lap, tire and pit-strategy analytics for motor racing, on Spark."""

__version__ = "0.1.0"
