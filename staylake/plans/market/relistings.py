"""Detection of homes that were delisted and later relisted under a new listing id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.geo import COORDINATES, MILLIMETRE_KM, round_to_millimetres
from staylake.operators.checkpoints import materialize
from staylake.operators.components import with_component
from staylake.operators.matching import match_greedily
from staylake.operators.spatial.radius import join_within_radius
from staylake.plans.silver.listings import refine_listings
from staylake.plans.silver.reviews import refine_reviews, filter_complete_reviews
from staylake.sources.tables import read_raw

MAX_DISTANCE_METRES = 150
MATCH_KEYS = ["host_id", "accommodates", "property_category"]


def match_relistings(spans: DataFrame, max_metres: float) -> DataFrame:
    """Match ended listings (``left``) to later ones that appear to be the same home (``right``).

    Candidates are matched greedily by shortest time gap, then shortest distance, then lowest ids.
    Listings with identical first or last observations form an equivalence class, which avoids
    generating a candidate pair for every combination of identical units.
    """

    def build_class_key(endpoint: str) -> Column:
        return F.concat(F.lit(endpoint), F.md5(F.to_json(endpoint)))

    def get_distinct_classes(endpoint: str, side: str) -> DataFrame:
        classes = (
            spans.select(build_class_key(endpoint).alias(side), f"{endpoint}.*")
            .dropna()
            .distinct()
        )
        return classes.withColumnRenamed("snapshot_date", f"{endpoint}_date")

    radius_km = max_metres / 1000 + MILLIMETRE_KM
    end_classes = get_distinct_classes("last", "left")
    start_classes = get_distinct_classes("first", "right")
    gap_days = F.datediff("first_date", "last_date")
    distance_mm = round_to_millimetres(F.col("distance_km"))
    candidate_pairs = (
        join_within_radius(end_classes, start_classes, radius_km, by=MATCH_KEYS)
        .where((gap_days > 0) & (distance_mm <= 1000 * max_metres))
        .select("left", "right", F.struct(gap_days, distance_mm).alias("cost"))
    )
    class_keys = F.explode(F.array(build_class_key("last"), build_class_key("first")))
    return match_greedily(
        spans.select(class_keys, "listing_id").toDF("class", "id"), candidate_pairs
    )


def build_relisting_chains(
    listings: DataFrame, reviews: DataFrame, max_metres: float = MAX_DISTANCE_METRES
) -> DataFrame:
    """Return each listing's predecessor, plus its home's id, date range and total review count."""
    observation = F.struct("snapshot_date", *MATCH_KEYS, *COORDINATES)
    spans = materialize(
        listings.groupBy("listing_id").agg(
            F.min(observation).alias("first"), F.max(observation).alias("last")
        )
    )
    matches = match_relistings(spans, max_metres)
    home_window = Window.partitionBy("component")
    return (
        with_component(spans, "listing_id", matches.toDF("one", "other"))
        .join(matches.toDF("predecessor_id", "listing_id"), "listing_id", "left")
        .join(reviews.groupBy("listing_id").count(), "listing_id", "left")
        .select(
            "listing_id",
            "predecessor_id",
            F.min_by("listing_id", "first.snapshot_date")
            .over(home_window)
            .alias("home_id"),
            F.min("first.snapshot_date").over(home_window).alias("home_first_seen"),
            F.max("last.snapshot_date").over(home_window).alias("home_last_seen"),
            F.sum(F.zeroifnull("count")).over(home_window).alias("home_reviews"),
        )
    )


def relisted_homes(
    spark: SparkSession, data_dir: str, max_metres: float = MAX_DISTANCE_METRES
) -> DataFrame:
    """Link removed listings to the new ids under which the same homes were relisted."""

    def union_feeds(main_table: str, extra_table: str) -> DataFrame:
        # Deduplication keeps the greatest file name; a NUL suffix favours the main feed only on ties.
        suffixed_source_file = F.concat("source_file", F.lit("\0"))
        main_rows = read_raw(spark, data_dir, main_table).withColumn(
            "source_file", suffixed_source_file
        )
        return main_rows.unionByName(
            read_raw(spark, data_dir, extra_table), allowMissingColumns=True
        )

    listings = refine_listings(union_feeds("listings", "extra_listings"))
    reviews = filter_complete_reviews(
        refine_reviews(union_feeds("listing_reviews", "extra_reviews"))
    )
    return build_relisting_chains(listings, reviews, max_metres)
