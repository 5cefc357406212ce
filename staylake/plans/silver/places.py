"""Silver places table: one current row per point of interest (POI)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.text import normalized_set
from staylake.plans.silver.storage import publish_source, set_aside, silver_table
from staylake.session import resolve_output_dir, run_concurrently
from staylake.sources.responses import (
    failed_responses,
    json_integer,
    json_number,
    read_poi_responses,
)
from staylake.sources.versioned import VersionedTable

UNNAMED = "Unnamed"


def explode_places(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per ``place`` with an ``xid``, adding its ``position``.

    Each distinct xid in a response also gets a marker row with a null place and position. Counting
    the markers gives the responses per xid without shuffling every row, as a distinct count would.
    """

    def build_entry(xid: Column, position: Column, place: Column) -> Column:
        return F.struct(
            xid.alias("xid"), position.alias("position"), place.alias("place")
        )

    null = F.lit(None)
    entries = F.concat(
        F.transform(
            "records", lambda place, position: build_entry(place.xid, position, place)
        ),
        F.transform(
            F.array_distinct("records.xid"), lambda xid: build_entry(xid, null, null)
        ),
    )
    return (
        read_poi_responses(responses)
        .select(
            "response_id",
            "fetched_at",
            F.inline_outer(F.when(_all_records_are_objects(), entries)),
        )
        .where(F.isnotnull("xid"))
    )


def place_columns() -> list[Column]:
    """Return the typed fields of a ``place`` record. Coordinates are null unless both are valid."""
    place = F.col("place")
    latitude = json_number(place.point.lat)
    longitude = json_number(place.point.lon)
    has_valid_coordinates = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return [
        place.xid.alias("xid"),
        F.coalesce(place["name"], F.lit(UNNAMED)).alias("poi_name"),
        json_integer(place.rate).alias("rate"),
        normalized_set(F.split(place.kinds, ",")).alias("kinds"),
        F.when(has_valid_coordinates, latitude).alias("latitude"),
        F.when(has_valid_coordinates, longitude).alias("longitude"),
    ]


def refine_places(responses: DataFrame) -> DataFrame:
    """Return the latest record for each place and the number of responses that contain it."""
    recency = F.struct("fetched_at", "response_id", "position")
    return (
        explode_places(responses)
        .groupBy("xid")
        .agg(
            F.max_by("place", recency).alias("place"),
            F.count_if(F.isnull("position")).alias("responses"),
        )
        .select(*place_columns(), "responses")
    )


def publish_places(responses: DataFrame, root: str) -> VersionedTable:
    """Rebuild the places table from all responses, quarantining failed and malformed ones."""
    table = silver_table(responses.sparkSession, root, "places")
    outcome = F.when(~_all_records_are_objects(), "unreadable").otherwise(
        F.col("outcome")
    )
    rejected_rows = failed_responses(
        read_poi_responses(responses).withColumn("outcome", outcome)
    )
    run_concurrently(
        responses.sparkSession,
        lambda: table.overwrite(refine_places(responses)),
        lambda: set_aside(rejected_rows, root, "places"),
    )
    return table


def silver_pois(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse POI API responses into the silver table, with one row per place."""
    root = resolve_output_dir(spark, output_dir)
    return publish_source(spark, data_dir, "places", root, publish_places).read()


def _all_records_are_objects() -> Column:
    return F.forall("records", F.isnotnull)
