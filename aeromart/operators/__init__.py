"""DataFrame transformations from raw responses to the star schema, plus data quality checks."""
