"""Monthly demand forecast per district, backtested on the last complete months."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.dates import month_index, month_start
from staylake.operators.checkpoints import materialize, materialize_and_measure
from staylake.plans.demand.seasons import (
    district_reviews,
    seasonal_index,
    fill_missing_months,
)
from staylake.plans.lake import Lake
from staylake.session import resolve_output_dir
from staylake.sources.reports import write_report

TEST_MONTHS = 3
LEVEL_MONTHS = 3
TREND_MONTHS = 24
SHARE_HALF_LIFE_MONTHS = 6


def forecast_demand(reviews: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Forecast review counts for the test months using only earlier reviews.

    The latest review month is incomplete, so the test months are those just before it. Level,
    trend and seasonality come from the less noisy citywide series, and the forecast is allocated
    to districts by their recent share. The naive baseline repeats the last training month.
    """
    review_month = month_start("review_date").alias("review_month")
    monthly_reviews, last_month = materialize_and_measure(
        district_reviews(reviews, latest_listings, review_month),
        F.unix_date(F.max("review_month")),
    )
    forecast_origin = F.add_months(
        F.date_from_unix_date(F.lit(last_month)), -TEST_MONTHS - 1
    )
    horizon = month_index("review_month") - month_index(forecast_origin)
    review_count = F.col("reviews")
    weighted_reviews = F.sum(
        F.when(
            horizon <= 0, review_count * F.pow(2.0, horizon / SHARE_HALF_LIFE_MONTHS)
        )
    )

    def sum_reviews_at(step: int) -> Column:
        return F.sum(F.when(horizon == step, review_count).otherwise(0))

    district_stats = (
        monthly_reviews.groupBy("district")
        .agg(
            weighted_reviews.alias("weight"),
            sum_reviews_at(0).alias("baseline_reviews"),
            F.array(*map(sum_reviews_at, range(1, TEST_MONTHS + 1))).alias("actuals"),
        )
        .where(F.isnotnull("weight"))
    )
    city_forecast = (
        _forecast_city(monthly_reviews, horizon)
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    district_share = F.coalesce(
        F.try_divide("weight", monthly_reviews.agg(weighted_reviews).scalar()), F.lit(0)
    )
    return district_stats.select("*", F.inline(city_forecast)).select(
        "district",
        "review_month",
        F.element_at("actuals", horizon).alias("actual_reviews"),
        "baseline_reviews",
        (district_share * F.col("city_forecast")).alias("forecast_reviews"),
    )


def _forecast_city(monthly_reviews: DataFrame, horizon: Column) -> DataFrame:
    """Apply classical decomposition: deseasonalize, extrapolate level and trend, reseasonalize."""
    city_series = fill_missing_months(
        monthly_reviews.groupBy("review_month").agg(F.sum("reviews").alias("reviews"))
    )
    seasonal_factor = F.avg("index").over(Window.partitionBy(F.month("review_month")))
    global_window = Window.partitionBy()

    def restrict_to_lookback(value: Column, lookback_months: int) -> Column:
        return F.when((horizon > -lookback_months) & F.isnotnull("adjusted"), value)

    deseasonalized = F.col("adjusted")
    level = F.avg(restrict_to_lookback(deseasonalized, LEVEL_MONTHS)).over(
        global_window
    )
    level_horizon = F.avg(restrict_to_lookback(horizon, LEVEL_MONTHS)).over(
        global_window
    )
    trend = F.coalesce(
        F.regr_slope(restrict_to_lookback(deseasonalized, TREND_MONTHS), horizon).over(
            global_window
        ),
        F.lit(0),
    )
    forecast = F.greatest(
        (level + trend * (horizon - level_horizon)) * F.col("season"), F.lit(0)
    )
    return (
        city_series.withColumn("reviews", F.when(horizon <= 0, F.col("reviews")))
        .withColumn("index", seasonal_index())
        .withColumn("season", F.coalesce(seasonal_factor, F.lit(1)))
        .withColumn("adjusted", F.try_divide("reviews", "season"))
        .select("review_month", forecast.alias("city_forecast"))
        .where(horizon.between(1, TEST_MONTHS))
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    actual = F.col("actual_reviews")
    return forecast.agg(
        F.sum(F.abs(F.col("forecast_reviews") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline_reviews") - actual)).alias("baseline_error"),
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast monthly demand per district, alongside actuals and a naive baseline."""
    lake = Lake(spark, data_dir)
    forecast = materialize(forecast_demand(lake.reviews(), lake.latest_listings()))
    write_report(
        forecast_errors(forecast),
        resolve_output_dir(spark, output_dir),
        "forecast_errors",
    )
    return forecast
