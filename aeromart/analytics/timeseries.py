"""Time-series analysis: gaps, UTC conversion, rolling means, pollution episodes and pollen seasons.

No step sorts the raw readings of a whole series in one task. Each series is either partitioned
into time blocks or pre-aggregated to at most one row per hour or day, which bounds the sort size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromart.functions import clock, keys
from aeromart.functions.text import finite_or_null
from aeromart.runtime import estimate_task_count
from aeromart.schemas import SERIES_KEY, WIND_DIRECTION

AIR_SERIES = ["station_id", "indicator_code"]
BLOCK_HOURS = 24 * 32
# Sorting for rolling means needs about 100 times the input's Parquet size in memory.
ROLLING_BYTES_PER_TASK = 2 << 20
EPISODE_THRESHOLD = 50.0
EPISODE_MIN_HOURS = 3
SEASON_START_PERCENT = 5
SEASON_END_PERCENT = 95


def filter_non_circular_air_readings(measurements: DataFrame) -> DataFrame:
    """Return air-quality readings except wind direction, which is circular and can't be averaged."""
    return measurements.filter(
        keys.is_air_quality() & (F.col("indicator_code") != WIND_DIRECTION)
    )


def compute_hourly_max_levels(
    measurements: DataFrame, indicator_code: str
) -> DataFrame:
    """Compute an indicator's maximum finite ``level`` per station and wall-clock ``hour`` index."""
    return (
        measurements.filter(
            keys.is_air_quality() & (F.col("indicator_code") == indicator_code)
        )
        .groupBy("station_id", clock.hour_index(F.col("observed_at")).alias("hour"))
        .agg(F.max(finite_or_null(F.col("value_numeric"))).alias("level"))
    )


def find_series_gaps(measurements: DataFrame) -> DataFrame:
    """Find runs of missing hours (days for pollen) within each series.

    The hour skipped by the spring DST transition does not count as missing. Each day is first
    aggregated into a bitmask of observed hours; gaps are then found within and between masks.
    """
    hour_bit = F.when(keys.is_pollen(), 1).otherwise(
        clock.hour_bit(F.col("observed_at"))
    )
    day_start = F.unix_date(clock.observed_date()).cast("long") * 24
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_start")
    last_before = F.col("before")
    first_after = F.col("after")
    missing_periods = F.when(
        keys.is_pollen(), F.expr("(after - before) DIV 24 - 1")
    ).otherwise(clock.real_hours_between(last_before, first_after))
    previous_hour_in_day = _last_hour(F.expr("hours & (shiftleft(1, hour) - 1)"))
    return (
        measurements.groupBy(*SERIES_KEY, day_start.alias("day_start"))
        .agg(F.bit_or(hour_bit).alias("hours"))
        .withColumn(
            "earlier_days", F.lag(_last_hour(F.col("hours"))).over(series_window)
        )
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .filter("getbit(hours & ~shiftleft(hours, 1), hour) = 1")
        .withColumn("before", F.coalesce(previous_hour_in_day, "earlier_days"))
        .withColumn("after", F.expr("day_start + hour"))
        .select(
            *SERIES_KEY,
            clock.hour_start(last_before).alias("last_before"),
            clock.hour_start(first_after).alias("first_after"),
            missing_periods.alias("missing_periods"),
        )
        .filter("missing_periods > 0")
    )


def _last_hour(mask: Column) -> Column:
    """Return ``day_start`` plus the position of the highest set bit, or null if ``mask`` is 0."""
    return F.when(mask != 0, F.col("day_start") + F.length(F.bin(mask)) - 1)


def build_utc_timeline(measurements: DataFrame) -> DataFrame:
    """Convert air-quality reading timestamps from local time to UTC.

    ``local_hour_occurrence`` disambiguates the hour repeated by the autumn DST transition.
    Readings in the skipped spring hour get a null UTC timestamp.
    """
    local_time = F.col("observed_at")
    hour = clock.hour_index(local_time)
    year = F.year(local_time)
    dst_start = clock.skipped_hour(year)
    dst_end = clock.repeated_hour(year)
    clock_state = (
        F.when(hour == dst_start, "skipped")
        .when(hour != dst_end, "regular")
        .when(F.col("local_hour_occurrence") == 1, "repeated_first")
        .otherwise("repeated_second")
    )
    is_dst = ((hour > dst_start) & (hour < dst_end)) | (
        F.col("clock_state") == "repeated_first"
    )
    utc_offset = F.when(is_dst, clock.SUMMER_UTC_OFFSET_HOURS).otherwise(
        clock.WINTER_UTC_OFFSET_HOURS
    )
    utc_time = F.timestamp_micros(
        clock.wall_clock_micros(local_time) - utc_offset * clock.MICROS_PER_HOUR
    )
    return (
        measurements.filter(keys.is_air_quality())
        .withColumn("clock_state", clock_state)
        .select(
            *AIR_SERIES,
            local_time,
            "local_hour_occurrence",
            F.when(F.col("clock_state") != "skipped", utc_time).alias(
                "observed_at_utc"
            ),
            "clock_state",
            "value_numeric",
        )
    )


def rolling_means(measurements: DataFrame, spans: Sequence[int] = (8, 24)) -> DataFrame:
    """Compute trailing means over ``spans`` hours per air-quality series and distinct timestamp.

    Series are partitioned into time blocks that are processed independently. Readings near the
    end of a block are replicated into the next so that windows can cross the boundary. The task
    count scales with input size to keep memory per task constant.

    Each block is split into buckets one span long. A window is a prefix of one bucket plus a
    suffix of the previous one, so two running sums compute it in linear time. Nothing is
    subtracted, so an extreme value cannot cause precision loss in windows that exclude it.
    """
    block_micros = max(BLOCK_HOURS, *spans) * clock.MICROS_PER_HOUR
    overlap_micros = max(spans) * clock.MICROS_PER_HOUR
    time_micros = clock.wall_clock_micros(F.col("observed_at"))
    value = finite_or_null(F.col("value_numeric"))
    block_keys = [*AIR_SERIES, "block"]
    source_block = clock.floor_div(time_micros, block_micros)
    target_blocks = F.sequence(
        source_block, clock.floor_div(time_micros + overlap_micros, block_micros)
    )
    span_micros = F.col("span") * clock.MICROS_PER_HOUR
    is_replica = F.col("lent") == 1

    bucket_window = Window.partitionBy(*block_keys, "span", "bucket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = bucket_window.orderBy("phase")
    suffix_window = bucket_window.orderBy(F.desc("phase"), "lent")

    def rolling_sum(name: str) -> Column:
        original = F.when(~is_replica, F.col(name))
        replica = F.when(is_replica, F.col(name))
        return F.zeroifnull(F.sum(original).over(prefix_window)) + F.zeroifnull(
            F.sum(replica).over(suffix_window)
        )

    metrics = {"count": F.col("count"), "mean": F.try_divide("total", "count")}
    return (
        filter_non_circular_air_readings(measurements)
        .select(
            *AIR_SERIES,
            "observed_at",
            "value_numeric",
            F.explode(target_blocks).alias("block"),
        )
        .repartition(
            estimate_task_count(measurements, ROLLING_BYTES_PER_TASK), *block_keys
        )
        .groupBy(*block_keys, "observed_at")
        .agg(F.sum(value).alias("total"), F.count(value).alias("count"))
        .withColumn("span", F.explode(F.lit(list(spans))))
        .withColumn("lent", F.explode(F.lit([0, 1])))
        .withColumn("bucket", clock.floor_div(time_micros, span_micros) + F.col("lent"))
        .withColumn("phase", F.pmod(time_micros, span_micros))
        .withColumns({name: rolling_sum(name) for name in ("total", "count")})
        .filter(~is_replica & (F.col("block") == source_block))
        .groupBy(*block_keys, "observed_at")
        .agg(
            *[
                F.max(F.when(F.col("span") == span, metric)).alias(f"{name}_{span}h")
                for span in spans
                for name, metric in metrics.items()
            ]
        )
        .drop("block")
    )


def find_pollution_episodes(
    measurements: DataFrame,
    indicator_code: str = "pm10",
    threshold: float = EPISODE_THRESHOLD,
    min_hours: int = EPISODE_MIN_HOURS,
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours above ``threshold`` per station.

    The hour skipped by the spring DST transition is ignored unless the station reported it, in
    which case it is evaluated like any other hour.
    """
    hour = F.col("hour")
    exceeds_threshold = F.col("level") > threshold
    station_window = Window.partitionBy("station_id").orderBy("hour")
    is_consecutive = clock.real_hours_between(F.col("previous_high"), hour) == 0
    return (
        compute_hourly_max_levels(measurements, indicator_code)
        .filter(exceeds_threshold | clock.is_skipped_hour(hour))
        .withColumn(
            "previous_high", F.lag(F.when(exceeds_threshold, hour)).over(station_window)
        )
        .filter(exceeds_threshold)
        .withColumn(
            "episode",
            F.sum(F.when(is_consecutive, 0).otherwise(1)).over(station_window),
        )
        .groupBy("station_id", "episode")
        .agg(
            clock.hour_start(F.min(hour)).alias("first_hour"),
            clock.hour_start(F.max(hour)).alias("last_hour"),
            F.count("*").alias("hour_count"),
            F.max("level").alias("peak_value"),
            clock.hour_start(F.max_by(hour, F.struct("level", -hour))).alias(
                "peak_hour"
            ),
        )
        .filter(F.col("hour_count") >= min_hours)
        .drop("episode")
    )


def compute_pollen_seasons(measurements: DataFrame) -> DataFrame:
    """Compute the pollen season (5% to 95% of the annual total) per station, plant and year."""
    series_year_keys = ["station_id", "indicator_code", "year_number"]
    day = F.col("observed_date")
    cumulative_window = Window.partitionBy(*series_year_keys).orderBy(day)
    year_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def first_day_reaching(percent: int) -> Column:
        return F.min(F.when(F.col("running") * 100 >= F.col("total") * percent, day))

    return (
        measurements.filter(
            keys.is_pollen() & (finite_or_null(F.col("value_numeric")) > 0)
        )
        .groupBy("station_id", "indicator_code", clock.observed_date())
        .agg(F.max("value_numeric").alias("grains"))
        .withColumn("year_number", F.year(day))
        .withColumns(
            {
                "running": F.sum("grains").over(cumulative_window),
                "total": F.sum("grains").over(year_window),
            }
        )
        .groupBy(*series_year_keys)
        .agg(
            F.count("*").alias("pollen_days"),
            F.max("total").alias("annual_total"),
            first_day_reaching(SEASON_START_PERCENT).alias("season_start"),
            first_day_reaching(SEASON_END_PERCENT).alias("season_end"),
            F.max("grains").alias("peak_value"),
            F.min_by(day, F.struct(-F.col("grains"), day)).alias("peak_date"),
        )
    )
