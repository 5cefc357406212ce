"""Match listings to traveller personas based on attractions within walking distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.ranking import top_n_per_group
from staylake.plans.attractions.surroundings import WALKING_KM, count_places
from staylake.plans.lake import Lake

# Maps each attraction kind to a persona; ties go to the kind listed first.
PERSONAS = {
    "museums": "cultural explorer",
    "nightlife": "nightlife seeker",
    "architecture": "architecture lover",
    "parks": "quiet retreat",
    "food": "food lover",
}
SECLUDED_PERSONA = "quiet retreat"
RECOMMENDATION_LIMIT = 5


def tag_personas(
    listings: DataFrame, places: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each listing's walkable places by kind and assign the most frequent kind's persona."""
    has_kind = {kind: F.array_contains("kinds", kind) for kind in PERSONAS}
    max_count = F.greatest(*PERSONAS)
    top_kind_index = F.array_position(F.array(*PERSONAS), max_count).cast("int")
    persona = F.when(
        max_count > 0, F.element_at(F.lit(list(PERSONAS.values())), top_kind_index)
    )
    place_counts = count_places(
        listings, places, WALKING_KM, ["listing_id", *passthrough_cols], **has_kind
    )
    return place_counts.withColumn("persona", persona.otherwise(SECLUDED_PERSONA))


def persona_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each listing with the traveller persona that best matches its nearby attractions."""
    lake = Lake(spark, data_dir)
    return tag_personas(lake.latest_listings(), lake.located_places())


def recommend_listings(
    listings: DataFrame, places: DataFrame, limit: int = RECOMMENDATION_LIMIT
) -> DataFrame:
    """Return the top-rated available listings in the latest snapshot per persona and district."""
    latest_snapshot_date = listings.agg(F.max("snapshot_date")).scalar()
    available_listings = listings.where(
        (F.col("snapshot_date") == latest_snapshot_date)
        & F.isnotnull("rating_score")
        & (F.col("availability_365") > 0)
    )
    ranking_cols = ["rating_score", "number_of_reviews", "price"]
    order_by = [
        F.desc("rating_score"),
        F.desc_nulls_last("number_of_reviews"),
        "price",
        "listing_id",
    ]
    tagged_listings = tag_personas(
        available_listings, places, ["district", *ranking_cols]
    )
    top_listings = top_n_per_group(
        tagged_listings, ["persona", "district"], order_by, limit
    )
    return top_listings.select(
        "persona", "district", "position", "listing_id", *ranking_cols
    )


def persona_recommendations(
    spark: SparkSession, data_dir: str, limit: int = RECOMMENDATION_LIMIT
) -> DataFrame:
    """Recommend the top-rated available listings for each traveller persona in each district."""
    lake = Lake(spark, data_dir)
    return recommend_listings(lake.listings(), lake.located_places(), limit)
