"""Correlation between aspect scores and overall guest ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.statistics import correlation, slope
from staylake.operators.summaries import at_grains
from staylake.plans.lake import Lake
from staylake.plans.silver.cleaning import SCORE_NAMES

ASPECT_SCORES = [name for name in SCORE_NAMES.values() if name != "rating_score"]


def correlate_aspect_scores(listings: DataFrame) -> DataFrame:
    """Correlate each aspect score with the overall rating, per category and for "All"."""
    score = F.col("score").cast("double")
    rating = F.col("rating_score").cast("double")
    scores = listings.where(rating.isNotNull()).unpivot(
        ["property_category", "rating_score"], ASPECT_SCORES, "aspect", "score"
    )
    return (
        at_grains(
            scores.where(score.isNotNull()),
            {"category": ["property_category"], "city": []},
        )
        .groupBy(
            "property_category", F.substring_index("aspect", "_", 1).alias("aspect")
        )
        .agg(
            F.count("*").alias("listings"),
            F.avg(score).alias("avg_score"),
            correlation(score, rating).alias("correlation"),
            slope(score, rating).alias("slope"),
        )
    )


def rating_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cleanliness, location and other aspects correlate with overall ratings."""
    return correlate_aspect_scores(Lake(spark, data_dir).latest_listings())
