"""Solar generation and weather time series on Apache Spark, from raw API responses to forecasts."""

__version__ = "0.1.0"
