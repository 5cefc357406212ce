"""Read access to the raw and silver tables used by the reports."""

import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.text import fill_unknown
from staylake.plans.silver import (
    calendar,
    listings,
    night_sets,
    places,
    reviews,
    weather,
)
from staylake.plans.silver.downloaded import snapshots_to_merge
from staylake.plans.silver.storage import raw_stamps, read_source, silver_table
from staylake.sources.tables import read_raw


class StaleTableWarning(UserWarning):
    """Issued on reading a table whose input has changed; a warnings filter can make it an error."""


@dataclass(frozen=True)
class Lake:
    """Reader for the tables under one root directory.

    Published silver tables are read as stored, with a warning if they are stale. Unpublished ones
    are derived from the raw tables on the fly, so every report can run on either raw data or a
    fully built lake.
    """

    spark: SparkSession
    root: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_raw(self.spark, self.root, name)

    def listings(self) -> DataFrame:
        """Return one cleaned row per listing and snapshot."""
        if pending_snapshots := snapshots_to_merge(self.spark, self.root):
            _warn(
                f"The silver listings lack downloads of {', '.join(sorted(pending_snapshots))}"
            )
        return self._silver("listings", listings.refine_listings).drop(
            listings.DOWNLOAD_ID_COLUMN
        )

    def latest_listings(self) -> DataFrame:
        """Return each listing's row from the latest snapshot it appears in."""
        return listings.latest_listings(self.listings())

    def calendar(self) -> DataFrame:
        """Return one typed row per listing and night."""
        return self._silver("calendar", calendar.refine_calendar)

    def nights(self, *columns: str) -> DataFrame:
        """Return the calendar key and given columns, for per-listing processing in one shuffle."""

        def transform(raw_df: DataFrame) -> DataFrame:
            repartitioned = calendar.repartition_by_listing(
                calendar.typed_nights(raw_df), columns
            )
            return calendar.get_latest_nights(repartitioned)

        return self._silver("calendar", transform).select(*calendar.KEY, *columns)

    def night_sets(self, *columns: str) -> DataFrame:
        """Return calendar columns as night sets, for queries that do not need a row per night."""

        def transform(raw_df: DataFrame) -> DataFrame:
            return night_sets.deduplicate_night_sets(
                calendar.typed_night_sets(raw_df).repartition("listing_id")
            )

        df = self._silver("calendar", transform)
        if "stay_date" in df.columns:
            df = night_sets.fold_nights(df.select(*calendar.KEY, *columns))
        return df.select("listing_id", *columns, "stay_month", "days")

    def reviews(self) -> DataFrame:
        """Return one row per review."""
        return reviews.filter_complete_reviews(
            self._silver("reviews", reviews.refine_reviews)
        )

    def places(self) -> DataFrame:
        """Return one row per attraction."""
        return self._silver("places", places.refine_places)

    def located_places(self) -> DataFrame:
        """Return the attractions that have coordinates."""
        return self.places().dropna(subset="latitude")

    def weather(self) -> DataFrame:
        """Return one row per weather site and hour."""
        return self._silver("weather", weather.refine_weather)

    def _silver(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = silver_table(self.spark, self.root, name)
        if not table.exists():
            return transform(read_source(self.spark, self.root, name))
        if (fingerprints := raw_stamps(self.spark, self.root, name)) and table.behind(
            "raw", fingerprints
        ):
            _warn(f"The raw table has changed since {table.path} was built from it")
        return table.read()


def with_district(df: DataFrame, latest_listings: DataFrame) -> DataFrame:
    """Add each listing's ``district``, defaulting to "Unknown" for unmatched listings.

    Callers pre-aggregate to at most one row per listing and day, so the join key is not skewed.
    """
    districts = latest_listings.select("listing_id", "district")
    return df.join(districts, "listing_id", "left").withColumn(
        "district", fill_unknown("district")
    )


def _warn(message: str) -> None:
    warnings.warn(message, StaleTableWarning, stacklevel=3)
