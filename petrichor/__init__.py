"""Next-day rain prediction for a network of weather stations, on Spark."""

__version__ = "0.1.0"
