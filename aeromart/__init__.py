"""A Spark warehouse for hourly air-quality and daily pollen readings."""

__version__ = "0.1.0"
