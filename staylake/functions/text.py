"""Extract labels and normalized sets from free text."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Matches a JSON array containing only strings and nulls. Possessive quantifiers prevent
# backtracking and recursion on long arrays.
_ENTRY = r'\s*+(?:"(?:[^"\\]++|\\.)*+"|null)\s*+'
_STRING_ARRAY = rf"^\s*+\[{_ENTRY}(?:,{_ENTRY})*+\]\s*+\z"


class LabelRules(NamedTuple):
    """Labels mapped to the lowercase phrases they match, in order of precedence."""

    phrases: Mapping[str, Sequence[str]]
    default: str


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or the default if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def label_by_phrase(lower_text: Column, rules: LabelRules) -> Column:
    """Return the first label with a phrase found in the text, ignoring word boundaries."""
    matches = {
        label: reduce(or_, map(lower_text.contains, phrases))
        for label, phrases in rules.phrases.items()
    }
    return first_matching_label(matches, rules.default)


def fill_unknown(text: Column | str) -> Column:
    """Replace null with "Unknown"."""
    return F.coalesce(text, F.lit(UNKNOWN))


def normalized_set(entries: Column) -> Column:
    """Trim, lowercase, deduplicate and sort the entries, dropping nulls and empty strings."""
    cleaned = F.transform(
        entries, lambda entry: F.lower(F.trim(F.coalesce(entry, F.lit(""))))
    )
    distinct = F.sort_array(F.array_distinct(F.array_remove(cleaned, "")))
    return F.coalesce(distinct, F.array().cast("array<string>"))


def amenity_set(amenities: Column) -> Column:
    """Parse a JSON string array into a normalized set. Any other input yields an empty array."""
    entries = F.from_json(amenities, "array<string>", {"allowSingleQuotes": "false"})
    return normalized_set(F.when(amenities.rlike(_STRING_ARRAY), entries))
