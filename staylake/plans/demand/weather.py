"""City weather aggregates and their relationship to prices, occupancy and demand."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.dates import MICROS_PER_HOUR, month_start, utc_date
from staylake.functions.numbers import true_fraction
from staylake.functions.statistics import correlation, slope
from staylake.functions.text import UNKNOWN, fill_unknown
from staylake.operators.checkpoints import materialize
from staylake.plans.lake import Lake, with_district
from staylake.session import resolve_output_dir
from staylake.sources.tables import write_table

MAX_GAP_HOURS = 6
HOURS_PER_BUCKET = 30 * 24

# Measures to correlate, mapped to their daily aggregate columns.
MARKET_MEASURES = {"price": "avg_price", "occupancy": "occupancy"}
WEATHER_MEASURES = {
    "temperature": "avg_temperature",
    "precipitation": "precipitation_mm",
}


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate readings from all sites by UTC day, including the most frequent known condition."""
    known_condition = F.nullif("weather_condition", F.lit(UNKNOWN))
    return readings.groupBy(utc_date("observed_at").alias("weather_date")).agg(
        F.count("*").alias("readings"),
        F.count_distinct("site_id").alias("sites"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        (24 * F.avg("precipitation")).alias("precipitation_mm"),
        fill_unknown(F.mode(known_condition, deterministic=True)).alias(
            "main_condition"
        ),
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll hourly readings up to the city's daily weather."""
    return aggregate_daily_weather(Lake(spark, data_dir).weather())


def interpolate_temperature_gaps(readings: DataFrame) -> DataFrame:
    """Return each site's non-null temperatures, with short gaps linearly interpolated on the hour.

    The window is partitioned by site and 30-day bucket. Readings near the end of a bucket are
    replicated into the next one; this overlap is sufficient because the gap length is bounded.
    """
    max_gap = MAX_GAP_HOURS * MICROS_PER_HOUR
    bucket_size = HOURS_PER_BUCKET * MICROS_PER_HOUR
    end = F.col("end")
    start = F.col("start")
    instant = F.col("instant")
    source_bucket = F.floor(end / bucket_size)
    last_bucket = F.floor((end + max_gap) / bucket_size)
    bucket_window = Window.partitionBy("site_id", "stretch").orderBy("end")
    intervals = (
        readings.where(F.isnotnull("temperature"))
        .select("site_id", "temperature", F.unix_micros("observed_at").alias("end"))
        .withColumn("stretch", F.explode(F.sequence(source_bucket, last_bucket)))
        .withColumns(
            {
                "start": F.lag("end").over(bucket_window),
                "before": F.lag("temperature").over(bucket_window),
            }
        )
        .where(F.col("stretch") == source_bucket)
    )

    next_hour = start - F.pmod(start, MICROS_PER_HOUR) + MICROS_PER_HOUR
    instants = F.when(
        (end - start <= max_gap) & (next_hour < end),
        F.array_append(F.sequence(next_hour, end - 1, F.lit(MICROS_PER_HOUR)), end),
    ).otherwise(F.array(end))
    end_temp = F.col("temperature")
    start_temp = F.col("before")
    is_filled = instant < end
    interpolated = F.round(
        start_temp + (end_temp - start_temp) * ((instant - start) / (end - start)), 6
    )
    return intervals.withColumn("instant", F.explode(instants)).select(
        "site_id",
        F.timestamp_micros(instant).alias("observed_at"),
        F.when(is_filled, interpolated).otherwise(end_temp).alias("temperature"),
        is_filled.alias("is_filled"),
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in each site's hourly temperatures."""
    return interpolate_temperature_gaps(Lake(spark, data_dir).weather())


def _market_aggregates() -> list[Column]:
    return [
        F.avg("price").alias("avg_price"),
        true_fraction(~F.col("is_available")).alias("occupancy"),
    ]


def _count_daily_reviews(reviews: DataFrame, date_alias: str) -> DataFrame:
    return reviews.groupBy(F.col("review_date").alias(date_alias)).agg(
        F.count("*").alias("reviews")
    )


def _weather_by_stay_date(readings: DataFrame) -> DataFrame:
    weather = aggregate_daily_weather(readings).withColumnRenamed(
        "weather_date", "stay_date"
    )
    return weather.select(
        "stay_date", "avg_temperature", "precipitation_mm", "main_condition"
    )


def join_market_and_weather(
    calendar: DataFrame, reviews: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate the calendar, reviews and weather by day, then join them into one row per night."""
    return (
        calendar.groupBy("stay_date")
        .agg(F.count("*").alias("listings"), *_market_aggregates())
        .join(_count_daily_reviews(reviews, "stay_date"), "stay_date", "left")
        .fillna(0, "reviews")
        .join(_weather_by_stay_date(readings), "stay_date", "left")
    )


def weather_market_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the gold table of daily prices, occupancy, review counts and weather."""
    lake = Lake(spark, data_dir)
    daily_metrics = join_market_and_weather(
        lake.calendar(), lake.reviews(), lake.weather()
    )
    return write_table(
        daily_metrics,
        f"{resolve_output_dir(spark, output_dir)}/gold/weather_market_daily",
    )


def correlate_with_weather(
    calendar: DataFrame, latest_listings: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute the correlation and slope of each daily market/weather measure pair per district."""
    measure_pairs = (
        F.struct(
            F.lit(market_measure).alias("market_measure"),
            F.lit(weather_measure).alias("weather_measure"),
            F.col(MARKET_MEASURES[market_measure]).alias("market"),
            F.col(WEATHER_MEASURES[weather_measure]).alias("weather"),
        )
        for market_measure, weather_measure in product(
            MARKET_MEASURES, WEATHER_MEASURES
        )
    )
    x, y = F.col("weather"), F.col("market")
    return (
        with_district(calendar, latest_listings)
        .groupBy("district", "stay_date")
        .agg(*_market_aggregates())
        .join(_weather_by_stay_date(readings), "stay_date", "left")
        .select("district", F.inline(F.array(*measure_pairs)))
        .groupBy("district", "market_measure", "weather_measure")
        .agg(
            F.regr_count(y, x).cast("int").alias("days"),
            correlation(x, y).alias("correlation"),
            slope(x, y).alias("slope"),
        )
    )


def weather_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate prices and occupancy with temperature and precipitation in each district."""
    lake = Lake(spark, data_dir)
    calendar = lake.nights("is_available", "price")
    return correlate_with_weather(calendar, lake.latest_listings(), lake.weather())


def compare_demand_by_weather(reviews: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare review counts per weather condition to a baseline of each month's daily mean."""
    daily_reviews = materialize(_count_daily_reviews(reviews, "weather_date"))
    min_date, max_date = (
        daily_reviews.agg(agg_fn("weather_date")).scalar() for agg_fn in (F.min, F.max)
    )
    month_window = Window.partitionBy(month_start("weather_date"))
    return (
        aggregate_daily_weather(readings)
        .where(F.col("weather_date").between(min_date, max_date))
        .join(daily_reviews, "weather_date", "left")
        .fillna(0, "reviews")
        .withColumn("expected", F.avg("reviews").over(month_window))
        .groupBy("main_condition")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.sum("reviews").alias("reviews"),
            F.sum("expected").alias("expected_reviews"),
        )
        .withColumn("demand_ratio", F.try_divide("reviews", "expected_reviews"))
    )


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seasonally adjusted demand on dry, rainy, snowy and foggy days."""
    lake = Lake(spark, data_dir)
    return compare_demand_by_weather(lake.reviews(), lake.weather())
