"""Particulate matter models, trained and scored with Spark ML."""
