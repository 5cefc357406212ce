"""Configuration for the city covered by the snapshots."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def contains(
        self, latitude: str = "latitude", longitude: str = "longitude"
    ) -> Column:
        """Check whether a point is inside the box. Never true for null or NaN coordinates."""
        within_latitudes = F.col(latitude).between(self.south, self.north)
        return within_latitudes & F.col(longitude).between(self.west, self.east)


# City bounds, attraction lookup bounds, and the city centre as (latitude, longitude).
CITY_BOX = BoundingBox(south=52.3, north=52.7, west=13.0, east=13.8)
INNER_CITY_BOX = BoundingBox(south=52.48, north=52.54, west=13.35, east=13.45)
CITY_CENTRE = (52.52, 13.405)

# Host and path under which the city's snapshot files are published.
LINK_PREFIX = "data.stays.example/norvia/mt/metropol/"
