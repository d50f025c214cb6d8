"""Join an external CSV file with warehouse data without ingesting the file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aeromart.analytics.cities import compute_city_totals
from aeromart.sources.csv_files import register_csv

_FIGURES_WITH_READINGS_SQL = """
    SELECT figures.*, coalesce(totals.reading_rows, 0) AS reading_rows, totals.pm10_mean
    FROM city_figures AS figures
    LEFT JOIN {totals} AS totals ON totals.city_name = figures.city
"""


def enrich_city_figures(
    path: str, measurements: DataFrame, station_catalog: DataFrame
) -> DataFrame:
    """Enrich each CSV row with its city's reading count and mean PM10, joining on ``city``.

    The file remains queryable in SQL as the view ``city_figures``.
    """
    spark = measurements.sparkSession
    register_csv(spark, path, "city_figures", text_columns=["city"])
    return spark.sql(
        _FIGURES_WITH_READINGS_SQL,
        totals=compute_city_totals(measurements, station_catalog),
    )
