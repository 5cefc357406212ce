"""Cleaning rules that cast, filter and categorise raw listing rows.

Every step is a narrow transformation, so the chain runs as a single stage without a shuffle, on
both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.city import CITY_BOX, BoundingBox
from staylake.functions.numbers import null_if_out_of_range, parse_money, parse_number
from staylake.functions.text import LabelRules, first_matching_label, label_by_phrase
from staylake.operators.profiling import require_columns

# A valid price is strictly greater than MIN_PRICE; SCORE_RANGE is inclusive.
MIN_PRICE = 10
SCORE_RANGE = (0, 5)
TOP_SCORE = 4.8

# Source-to-clean column name mapping for the seven review scores.
SCORE_NAMES = {
    "review_scores_rating": "rating_score",
    "review_scores_accuracy": "accuracy_score",
    "review_scores_cleanliness": "cleanliness_score",
    "review_scores_checkin": "checkin_score",
    "review_scores_communication": "communication_score",
    "review_scores_location": "location_score",
    "review_scores_value": "value_score",
}

# The 21 source columns used by the clean table, with their target types.
SOURCE_TYPES = {
    "id": "bigint",
    "host_id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "neighbourhood_group_cleansed": "string",
    **dict.fromkeys(SCORE_NAMES, "float"),
    "reviews_per_month": "float",
    "number_of_reviews": "int",
    "price": "float",
    "minimum_nights": "int",
    "maximum_nights": "int",
    "property_type": "string",
    "amenities": "string",
    "accommodates": "int",
    "beds": "int",
}

# Rules for the three property type labels. The first match wins, so "houseboat" maps to "House".
PROPERTY_LABELS = {
    "property_category": LabelRules(
        {
            "Entire Property": ["entire"],
            "Private Room": ["private room"],
            "Shared Room": ["shared room"],
            "Hotel/Hostel Room": ["room in"],
        },
        default="Other",
    ),
    "accommodation_type": LabelRules(
        {
            "Commercial": ["hotel", "hostel"],
            "Residential": [
                "home",
                "house",
                "apartment",
                "condo",
                "villa",
                "cabin",
                "cottage",
                "loft",
            ],
            "Unique/Alternative": ["boat", "cave", "dome", "tiny", "camper", "rv"],
        },
        default="Other",
    ),
    "property_subtype": LabelRules(
        {
            "Condo/Apartment": ["condo"],
            "House": ["house", "home"],
            "Luxury": ["villa", "mansion"],
            "Hotel": ["hotel"],
            "Hostel": ["hostel"],
            "Watercraft": ["boat"],
            "Unique": ["cave", "dome", "tiny"],
        },
        default="Standard",
    ),
}


def clean(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return rows that pass all rules, with the ``keep`` columns followed by the 24 clean columns.

    Input columns may be typed or all strings. Duplicates are not removed.
    """
    return (
        select_source_columns(listings, keep)
        .transform(enforce_types)
        .transform(rename_columns)
        .transform(keep_priced)
        .transform(keep_inside)
        .transform(blank_bad_scores)
        .transform(with_property_labels)
    )


def rejected(listings: DataFrame) -> DataFrame:
    """Return the full raw rows that ``clean`` drops, with the first matching ``reason``."""
    price = parsed_price()
    reason = first_matching_label(
        {
            "missing_price": F.isnull("price"),
            "missing_location": ~has_location(),
            "bad_price": price.isNull(),
            "low_price": price <= MIN_PRICE,
            "missing_coordinates": ~has_coordinates(),
            "outside_city": ~CITY_BOX.contains(),
        }
    )
    flagged = require_columns(listings, SOURCE_TYPES).withColumn("reason", reason)
    return flagged.where(F.isnotnull("reason"))


def parsed_price() -> Column:
    """Return the raw price as a number, or null if it cannot be parsed."""
    return parse_money(F.col("price"), SOURCE_TYPES["price"])


def has_coordinates() -> Column:
    """Check whether a row has both a latitude and a longitude."""
    return F.isnotnull("latitude") & F.isnotnull("longitude")


def has_location() -> Column:
    """Check whether a row has coordinates or a district."""
    return has_coordinates() | F.isnotnull("neighbourhood_group_cleansed")


def has_critical_fields() -> Column:
    """Check whether a raw row has a location and a non-null price, even an unparseable one."""
    return F.isnotnull("price") & has_location()


def is_entire_property() -> Column:
    """Check whether a clean listing is an entire property rather than a room."""
    return F.col("property_category") == "Entire Property"


def is_top_score(score_column: str) -> Column:
    """Check whether a clean score is at least ``TOP_SCORE``; null if the score is null."""
    return F.col(score_column) >= TOP_SCORE


def cleaning_stages() -> dict[str, Column]:
    """Return the predicate a raw row must satisfy at each cleaning stage, in order."""
    return {
        "loaded": F.lit(True),
        "critical_fields": has_critical_fields(),
        "priced": parsed_price() > MIN_PRICE,
        "inside_city": CITY_BOX.contains(),
    }


def select_source_columns(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` and source columns, raising an error if a source column is missing."""
    return require_columns(listings, SOURCE_TYPES).select(*keep, *SOURCE_TYPES)


def enforce_types(listings: DataFrame) -> DataFrame:
    """Cast the source columns to their target types. Invalid values become null."""
    input_types = dict(listings.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        if input_types[name] != "string":
            return F.col(name).try_cast(data_type)
        parse = parse_money if name == "price" else parse_number
        return parse(F.col(name), data_type)

    return listings.withColumns(
        {
            name: cast_column(name, data_type)
            for name, data_type in SOURCE_TYPES.items()
            if input_types[name] != data_type
        }
    )


def rename_columns(listings: DataFrame) -> DataFrame:
    """Rename the ID and score columns to match the clean schema."""
    return listings.withColumnsRenamed({"id": "listing_id", **SCORE_NAMES})


def keep_priced(listings: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Keep rows priced above ``min_price``; prices at or below it are placeholders."""
    return listings.where(F.col("price") > min_price)


def keep_inside(listings: DataFrame, box: BoundingBox = CITY_BOX) -> DataFrame:
    """Keep rows with coordinates inside the bounding box."""
    return listings.where(box.contains())


def blank_bad_scores(listings: DataFrame) -> DataFrame:
    """Set out-of-range scores to null without dropping their rows."""
    return listings.withColumns(
        {
            name: null_if_out_of_range(F.col(name), *SCORE_RANGE)
            for name in SCORE_NAMES.values()
        }
    )


def with_property_labels(listings: DataFrame) -> DataFrame:
    """Add the category, accommodation type and subtype of the free-text ``property_type``."""
    property_type = F.col("_lower_type")
    labels = {
        name: label_by_phrase(property_type, rules)
        for name, rules in PROPERTY_LABELS.items()
    }
    lowercased = listings.withColumn(
        "_lower_type", F.coalesce(F.lower("property_type"), F.lit(""))
    )
    return lowercased.withColumns(labels).drop("_lower_type")
