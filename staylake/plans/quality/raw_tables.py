"""Validation rules, profiling and audits for the raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.city import CITY_BOX
from staylake.functions.dates import month_start, utc_date
from staylake.operators.profiling import column_profile, orphan_counts, require_columns
from staylake.plans.silver import cleaning
from staylake.session import resolve_output_dir
from staylake.sources.csv_files import read_csv_tables
from staylake.sources.reports import write_report
from staylake.sources.responses import read_poi_responses, read_weather_responses
from staylake.sources.tables import read_raw

LOADED_TABLES = ("listings", "listing_calendar", "listing_reviews", "neighbourhoods")

# Foreign key relationships, from child (table, column) to parent (table, column).
RELATIONS = {
    "calendar_listing": (("listing_calendar", "listing_id"), ("listings", "id")),
    "review_listing": (("listing_reviews", "listing_id"), ("listings", "id")),
    "listing_calendar": (("listings", "id"), ("listing_calendar", "listing_id")),
    "listing_neighbourhood": (
        ("listings", "neighbourhood"),
        ("neighbourhoods", "neighbourhood"),
    ),
}


def rule_failure_counts() -> dict[str, Column]:
    """Map each quality rule for raw listings to an aggregate that counts its failures."""
    price = cleaning.parsed_price()
    invalid_scores = (
        ~F.col(name).between(*cleaning.SCORE_RANGE) for name in cleaning.SCORE_NAMES
    )
    return {
        "price_present": F.count_if(F.isnull("price")),
        "price_numeric": F.count_if(F.isnotnull("price") & price.isNull()),
        "price_above_10": F.count_if(price <= cleaning.MIN_PRICE),
        "location_present": F.count_if(~cleaning.has_location()),
        "inside_city": F.count_if(cleaning.has_coordinates() & ~CITY_BOX.contains()),
        "scores_in_range": F.count_if(F.greatest(*invalid_scores)),
        "nights_ordered": F.count_if(F.col("minimum_nights") > F.col("maximum_nights")),
        "host_present": F.count_if(F.isnull("host_id")),
        "id_unique": F.count("*") - F.count_distinct("id"),
    }


def validate_listings(listings: DataFrame) -> DataFrame:
    """Count failing rows per source file and rule, evaluating all rules in a single pass."""
    failure_counts = rule_failure_counts()
    return (
        require_columns(listings, ["source_file", *cleaning.SOURCE_TYPES])
        .groupBy("source_file")
        .agg(
            F.count("*").alias("total_rows"),
            *(count.alias(rule) for rule, count in failure_counts.items()),
        )
        .unpivot(
            ["source_file", "total_rows"], list(failure_counts), "rule", "failed_rows"
        )
        .select("source_file", "rule", "total_rows", "failed_rows")
        .withColumn("passed", F.col("failed_rows") == 0)
    )


def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each listing snapshot file against the quality rules and write the report."""
    report = validate_listings(read_raw(spark, data_dir, "listings"))
    return write_report(
        report, resolve_output_dir(spark, output_dir), "listing_validation"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the columns of each table and union the results, labelled by ``table_name``."""
    profiles = (
        column_profile(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the loaded tables: type, rows, nulls, distinct values, length."""
    return profile_tables(
        {name: read_raw(spark, data_dir, name) for name in LOADED_TABLES}
    )


def profile_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of the four CSV tables in ``data_dir`` and profile every column."""
    return profile_tables(read_csv_tables(spark, data_dir))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key relationship between the loaded tables."""
    tables = {name: read_raw(spark, data_dir, name) for name in LOADED_TABLES}
    reports = []
    for relation, column_refs in RELATIONS.items():
        child_keys, parent_keys = (
            tables[table].select(column) for table, column in column_refs
        )
        counts = orphan_counts(child_keys, parent_keys)
        reports.append(counts.select(F.lit(relation).alias("relation"), "*"))
    return reduce(DataFrame.union, reports)


def summarize_response_outcomes(responses: DataFrame, service: str) -> DataFrame:
    """Count one service's parsed responses and their records by month and outcome."""
    record_count = F.when(F.col("outcome") == "ok", F.size("records")).otherwise(0)
    return responses.groupBy(
        F.lit(service).alias("service"),
        month_start(utc_date("fetched_at")).alias("fetch_month"),
        "outcome",
    ).agg(F.count("*").alias("responses"), F.sum(record_count).alias("records"))


def api_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of failed, malformed, empty and successful API responses."""
    poi = read_poi_responses(read_raw(spark, data_dir, "poi_responses"))
    weather = read_weather_responses(read_raw(spark, data_dir, "weather_responses"))
    return summarize_response_outcomes(poi, "poi").union(
        summarize_response_outcomes(weather, "weather")
    )
