"""Demand seasonality at the city and district level."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.dates import month_index, month_start, week_start
from staylake.functions.text import first_matching_label
from staylake.operators.checkpoints import materialize
from staylake.operators.segmentation import segment_series
from staylake.operators.summaries import at_grains
from staylake.plans.lake import Lake, with_district

MIN_REGIME_WEEKS = 4
CHANGEPOINT_PENALTY = 1.0

# 2 ** 15 registers give a standard error of about 0.6 percent.
SKETCH_BITS = 15
GUEST_GRAINS = {
    "district_year": ["district", "review_year"],
    "district": ["district"],
    "year": ["review_year"],
    "total": [],
}


def district_reviews(
    reviews: DataFrame, latest_listings: DataFrame, period: Column
) -> DataFrame:
    """Count reviews per district and ``period``, which must be a named column.

    Reviews are pre-aggregated per listing so heavily reviewed listings do not skew the join.
    """
    listing_counts = reviews.groupBy(period, "listing_id").count()
    return (
        with_district(listing_counts, latest_listings)
        .groupBy("district", listing_counts.columns[0])
        .agg(F.sum("count").alias("reviews"))
    )


def fill_missing_months(counts: DataFrame) -> DataFrame:
    """Add zero-filled rows for missing months to a table of counts per ``review_month``.

    This window and downstream ones are unpartitioned, but only process one row per month.
    """
    month_idx = month_index("review_month")
    months_to_next = F.coalesce(
        F.lead(month_idx).over(Window.orderBy("review_month")) - month_idx, F.lit(1)
    )
    filled_counts = (
        F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
        for name in counts.drop("review_month").columns
    )
    return (
        counts.withColumn("step", months_to_next)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("step") - 1)))
        .select(
            F.add_months("review_month", "offset").alias("review_month"), *filled_counts
        )
    )


def seasonal_index() -> Column:
    """Return the ratio of monthly reviews to their centred 12-month moving average.

    The result is null for the first and last six months of the series.
    """
    month_window = Window.orderBy("review_month")
    inner_sum = F.sum("reviews").over(month_window.rowsBetween(-5, 5))
    endpoint_sum = F.lag("reviews", 6).over(month_window) + F.lead("reviews", 6).over(
        month_window
    )
    return F.try_divide("reviews", (inner_sum + endpoint_sum / 2) / 12)


def compute_seasonality(reviews: DataFrame) -> DataFrame:
    """Count monthly reviews, with month-over-month change, ratio to the mean and seasonal index."""
    monthly_counts = reviews.groupBy(
        month_start("review_date").alias("review_month")
    ).agg(
        F.count("*").alias("reviews"), F.count_distinct("listing_id").alias("listings")
    )
    review_count = F.col("reviews")
    month_window = Window.orderBy("review_month")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return fill_missing_months(monthly_counts).withColumns(
        {
            "monthly_change": review_count - F.lag(review_count).over(month_window),
            "ratio_to_mean": review_count / F.avg(review_count).over(full_window),
            "seasonal_index": seasonal_index(),
        }
    )


def seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly demand seasonality."""
    return compute_seasonality(Lake(spark, data_dir).reviews())


def find_demand_shifts(reviews: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Compare each district's monthly share of the city's reviews year over year.

    The shift is "up" above 5/4 of the prior-year share and "down" below 4/5. Shares are
    cross-multiplied so the comparison uses integer arithmetic.
    """
    monthly_counts = district_reviews(
        reviews, latest_listings, month_start("review_date").alias("review_month")
    ).withColumn(
        "city_reviews", F.sum("reviews").over(Window.partitionBy("review_month"))
    )
    prior_year_window = (
        Window.partitionBy("district")
        .orderBy(month_index("review_month"))
        .rangeBetween(-12, -12)
    )
    prior_reviews, prior_city_reviews = (
        F.max(name).over(prior_year_window) for name in ("reviews", "city_reviews")
    )
    current = F.col("reviews").cast("decimal(17,0)") * prior_city_reviews.cast(
        "decimal(17,0)"
    )
    prior = prior_reviews.cast("decimal(17,0)") * F.col("city_reviews").cast(
        "decimal(17,0)"
    )
    shifts = {
        "up": current * 4 > prior * 5,
        "down": current * 5 < prior * 4,
        "steady": prior.isNotNull(),
    }
    return monthly_counts.select(
        "district",
        "review_month",
        "reviews",
        F.coalesce(prior_reviews, F.lit(0)).alias("year_ago_reviews"),
        (F.col("reviews") / F.col("city_reviews")).alias("city_share"),
        (current.cast("double") / prior).alias("share_ratio"),
        first_matching_label(shifts).alias("shift"),
    )


def district_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect districts whose year-over-year change in demand diverges from the city's."""
    lake = Lake(spark, data_dir)
    return find_demand_shifts(lake.reviews(), lake.latest_listings())


def find_regimes(reviews: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Segment each district's weekly review counts into regimes by changepoint detection.

    Every district's series spans the date range of the whole table.
    """
    weekly_counts = materialize(
        district_reviews(
            reviews, latest_listings, week_start("review_date").alias("week")
        )
    )

    def to_week_index(date: Column | str) -> Column:
        return (F.datediff(date, "origin") / 7).cast("bigint")

    def to_week_start(week_index: Column) -> Column:
        return F.date_add("origin", (7 * week_index).cast("int"))

    counts = F.sort_array(F.collect_list(F.struct(to_week_index("week"), "reviews")))
    regimes = segment_series(
        F.col("counts"), F.col("weeks"), MIN_REGIME_WEEKS, CHANGEPOINT_PENALTY
    )
    return (
        weekly_counts.withColumn("origin", weekly_counts.agg(F.min("week")).scalar())
        .withColumn(
            "weeks", to_week_index(weekly_counts.agg(F.max("week")).scalar()) + 1
        )
        .groupBy("district", "origin", "weeks")
        .agg(counts.alias("counts"))
        .select("district", "origin", F.inline(regimes))
        .select(
            "district",
            to_week_start(F.col("start")).alias("first_week"),
            to_week_start(F.col("start") + F.col("length") - 1).alias("last_week"),
            F.col("length").cast("int").alias("weeks"),
            F.col("total").alias("reviews"),
        )
    )


def demand_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each district's history into high and low seasons."""
    lake = Lake(spark, data_dir)
    return find_regimes(lake.reviews(), lake.latest_listings())


def estimate_guests(reviews: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Estimate distinct guests by district and year, merging HyperLogLog sketches for rollups."""
    finest_grain = GUEST_GRAINS["district_year"]
    per_listing = (
        reviews.where(F.isnotnull("reviewer_id"))
        .groupBy(
            "listing_id", F.year("review_date").cast("string").alias("review_year")
        )
        .agg(
            F.count("*").alias("reviews"),
            F.hll_sketch_agg("reviewer_id", SKETCH_BITS).alias("guests"),
        )
    )
    rollup_aggs = F.sum("reviews").alias("reviews"), F.hll_union_agg("guests").alias(
        "guests"
    )
    per_district = (
        with_district(per_listing, latest_listings)
        .groupBy(*finest_grain)
        .agg(*rollup_aggs)
    )
    return (
        at_grains(per_district, GUEST_GRAINS)
        .groupBy("grain", *finest_grain)
        .agg(*rollup_aggs)
        .withColumn("guests", F.hll_sketch_estimate("guests"))
    )


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guest counts for each district and the city, per year and overall."""
    lake = Lake(spark, data_dir)
    return estimate_guests(lake.reviews(), lake.latest_listings())
