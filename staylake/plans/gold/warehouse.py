"""Star schema of listing nights with an SCD Type 2 listing dimension and daily weather."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import day_bitmask, month_start
from staylake.operators.checkpoints import materialize, materialize_and_measure
from staylake.operators.joins import skew_aware_join
from staylake.operators.profiling import require_one_match
from staylake.plans.demand.weather import aggregate_daily_weather
from staylake.plans.lake import Lake
from staylake.plans.silver.history import build_history
from staylake.plans.silver.night_sets import (
    repartition_for_write,
    fold_nights,
    explode_night_sets,
)
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.reports import write_report
from staylake.sources.tables import write_table

LISTING_KEY = ["listing_id", "version"]
DAY_KEY = ["stay_date"]


def build_fact_night_sets(
    night_sets: DataFrame, versions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Enrich night sets with their listing's daily review counts and version start dates.

    Versions and review counts are pre-aggregated to one row per listing, whose size is bounded by
    the number of elapsed days. This avoids join fan-out and shuffles night sets only by listing.
    """
    version_starts = versions.groupBy("listing_id").agg(
        F.collect_list("valid_from").alias("starts")
    )
    counts_by_date = F.map_from_entries(
        F.collect_list(F.struct("review_date", "count"))
    )
    review_counts = (
        reviews.groupBy("listing_id", "review_date")
        .count()
        .groupBy("listing_id")
        .agg(counts_by_date.alias("reviews"))
    )
    month = F.col("stay_month")

    def get_day_bit_in_month(date: Column) -> Column:
        return F.when(month_start(date) == month, day_bitmask(date)).otherwise(0)

    def is_in_night_set(date: Column, _: Column) -> Column:
        return get_day_bit_in_month(date).bitwiseAND(F.col("days")) != 0

    start_days_mask = F.aggregate(
        "starts",
        F.lit(0).cast("bigint"),
        lambda acc, start: acc.bitwiseOR(get_day_bit_in_month(start)),
    )
    return (
        night_sets.join(version_starts, "listing_id", "left")
        .join(review_counts, "listing_id", "left")
        .select(
            *night_sets.columns,
            F.map_filter("reviews", is_in_night_set).alias("reviews"),
            F.array_size(F.filter("starts", lambda start: start < month)).alias(
                "earlier_starts"
            ),
            start_days_mask.alias("start_days"),
        )
    )


def night_facts(night_sets: DataFrame) -> DataFrame:
    """Explode the output of ``build_fact_night_sets`` into one row per listing night.

    Each row has its review count and the listing ``version`` valid on that date.
    """
    # Versions are numbered from 1 with no gaps, so the valid version is the count started so far.
    month_to_date_mask = 2 * day_bitmask("stay_date") - 1
    versions_started = F.col("earlier_starts") + F.bit_count(
        F.col("start_days").bitwiseAND(month_to_date_mask)
    )
    return explode_night_sets(night_sets).select(
        "listing_id",
        "stay_date",
        "is_available",
        F.col("price").alias("night_price"),
        F.zeroifnull(F.try_element_at("reviews", "stay_date")).alias("reviews"),
        F.nullifzero(versions_started).alias("version"),
        "stay_month",
    )


def warehouse_night_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse's fact table of listing nights and its listing and day dimensions.

    Nothing is published unless every foreign key in the facts matches exactly one dimension row.
    Returns the stored facts joined to their dimension attributes.
    """
    lake = Lake(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    listing_dim = materialize(build_history(lake.listings()))
    night_sets, night_count = materialize_and_measure(
        build_fact_night_sets(
            lake.night_sets("is_available", "price"), listing_dim, lake.reviews()
        ),
        F.sum(F.bit_count("days")),
    )
    facts = night_facts(night_sets)
    repartitioned_facts = night_facts(
        repartition_for_write(night_sets, night_count or 0)
    )
    daily_weather = aggregate_daily_weather(lake.weather()).withColumnRenamed(
        "weather_date", "stay_date"
    )
    day_dim = materialize(
        facts.select(*DAY_KEY).distinct().join(daily_weather, DAY_KEY, "left")
    )
    run_concurrently(
        spark,
        lambda: require_one_match(facts, listing_dim, LISTING_KEY),
        lambda: require_one_match(facts, day_dim, DAY_KEY),
    )

    version_coverage = facts.agg(
        F.count("*").alias("nights"),
        F.count_if(F.isnull("version")).alias("nights_without_version"),
    )
    stored_facts, stored_listing_dim, stored_day_dim, _ = run_concurrently(
        spark,
        lambda: write_table(
            repartitioned_facts,
            f"{root}/warehouse/night_facts",
            "stay_month",
            rebalance=False,
        ),
        lambda: write_table(listing_dim, f"{root}/warehouse/listing_dimension"),
        lambda: write_table(day_dim, f"{root}/warehouse/day_dimension"),
        lambda: write_report(version_coverage, root, "warehouse_nights"),
    )
    listing_attributes = stored_listing_dim.select(
        *LISTING_KEY, "host_id", "property_type", F.col("price").alias("listed_price")
    )
    weather = stored_day_dim.select(
        *DAY_KEY, "avg_temperature", "precipitation_mm", "main_condition"
    )
    # A listing has at most one fact per day, so use the day count as an upper bound on key size
    # instead of counting facts per version.
    key_sizes = stored_listing_dim.select(
        *LISTING_KEY, F.lit(day_dim.count()).alias("count")
    )
    enriched_sets = skew_aware_join(
        fold_nights(stored_facts),
        listing_attributes,
        LISTING_KEY,
        "left",
        key_sizes=key_sizes,
    )
    return skew_aware_join(
        explode_night_sets(enriched_sets).drop("stay_month"), weather, DAY_KEY
    )
