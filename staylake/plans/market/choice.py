"""Find the listings with the best trade-off between price, availability and ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize
from staylake.operators.joins import skew_aware_join
from staylake.operators.ranking import compute_rank_counts, top_n_per_group
from staylake.operators.skyline import skyline
from staylake.plans.lake import Lake

DAYS_AHEAD = 365
BALANCE_MEASURES = ("price", "availability_365", "rating_score", "reviews_per_month")
TOP_N_PER_DISTRICT = 10


def filter_rated_and_available(listings: DataFrame) -> DataFrame:
    """Keep rated listings with between 1 and ``DAYS_AHEAD`` available nights."""
    is_available = F.col("availability_365").between(1, DAYS_AHEAD)
    return listings.where(F.isnotnull("rating_score") & is_available)


def rank_by_balance(listings: DataFrame, limit: int = TOP_N_PER_DISTRICT) -> DataFrame:
    """Return each district's top listings by mean percent rank across four measures.

    For each measure, a listing scores one point per peer with a worse value: higher for price,
    lower for the other measures.
    """
    columns = ["district", "listing_id", *BALANCE_MEASURES]
    candidates = materialize(
        filter_rated_and_available(listings).select(*columns).dropna()
    )
    measure_values = F.array(-F.col("price").cast("double"), *BALANCE_MEASURES[1:])
    unpivoted = candidates.select(
        "*", F.posexplode(measure_values).alias("measure", "merit")
    )
    rank_counts = compute_rank_counts(unpivoted, ["district", "measure"], ["merit"])
    peer_count = F.col("below") + F.col("equal") + F.col("above") - 1
    scored = (
        skew_aware_join(unpivoted, rank_counts, ["district", "measure", "merit"])
        .groupBy(*columns)
        .agg(F.sum("below").alias("points"), F.sum(peer_count).alias("most_points"))
    )
    return top_n_per_group(
        scored, ["district"], [F.desc("points"), "listing_id"], limit
    ).select(
        "district",
        "position",
        "listing_id",
        *BALANCE_MEASURES,
        F.coalesce(F.try_divide("points", "most_points"), F.lit(0)).alias(
            "balance_score"
        ),
    )


def best_balance(
    spark: SparkSession, data_dir: str, limit: int = TOP_N_PER_DISTRICT
) -> DataFrame:
    """Find each district's listings with the best balance of price, availability and ratings."""
    return rank_by_balance(Lake(spark, data_dir).latest_listings(), limit)


def find_pareto_front(listings: DataFrame) -> DataFrame:
    """Return the Pareto front of price, rating and availability per district and category."""
    group_columns = ["district", "property_category"]
    measures = ("price", "rating_score", "availability_365")
    candidates = filter_rated_and_available(listings).select(
        "listing_id", *group_columns, *measures
    )
    return skyline(candidates, group_columns, *measures, max_level=DAYS_AHEAD)


def pareto_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings not dominated by any comparable listing on price, rating and availability."""
    return find_pareto_front(Lake(spark, data_dir).latest_listings())
