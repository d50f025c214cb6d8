"""Predefined queries that take ``(spark, folder)`` and run on a folder of Parquet extracts.

The extracts are never modified. A query that runs a job uses a copy in scratch space and returns
what the job wrote. The ``sql`` folder contains equivalent plain SQL queries for the tests.
"""
