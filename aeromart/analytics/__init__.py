"""Chart data and time-series analysis over the stored readings."""
