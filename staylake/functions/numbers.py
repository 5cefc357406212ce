"""Parse numbers, currency amounts, percentages and boolean flags from untrusted text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("int", "bigint")

_PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?\z"


def strip_currency_formatting(text: Column) -> Column:
    """Remove dollar signs, thousands separators and surrounding spaces."""
    return F.trim(F.replace(F.replace(text, F.lit("$")), F.lit(",")))


def is_plain_integer(text: Column) -> Column:
    """Check whether the text is digits with an optional minus sign."""
    return text.rlike(r"^-?[0-9]+\z")


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text is digits with an optional minus sign and optional fractional part."""
    return text.rlike(f"^{_PLAIN_DECIMAL}")


def null_if_not_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def null_if_out_of_range(number: Column, low: float, high: float) -> Column:
    """Replace values outside the inclusive bounds with null."""
    return F.when(number.between(low, high), number)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a plain decimal as ``data_type``, returning null for invalid or out-of-range input.

    Integer types truncate the fractional part. A bare cast would also accept "1e3", "NaN" and "5f".
    """
    if data_type in INTEGER_TYPES:
        return F.when(
            is_plain_decimal(text), F.substring_index(text, ".", 1).try_cast(data_type)
        )

    # Avoid conditionals, since Spark re-evaluates an expression in each branch that references it.
    # Invalid text is replaced with NaN, and the modulo turns an overflow into NaN as well.
    number = F.regexp_replace(text, f"(?s)^(?!{_PLAIN_DECIMAL}).*", "NaN").cast(
        data_type
    )
    return F.nanvl(number % F.lit(math.inf).cast(data_type), F.lit(None))


def parse_money(text: Column, data_type: str) -> Column:
    """Parse an amount such as "$1,250.00", returning null for other currencies or invalid text."""
    return parse_number(strip_currency_formatting(text), data_type)


def parse_percent(text: Column) -> Column:
    """Parse an integer percentage such as "93%", returning null if invalid or above 100."""
    percent = F.when(
        text.rlike(r"^[0-9]+%\z"), F.substring_index(text, "%", 1).try_cast("int")
    )
    return F.when(percent <= 100, percent)


def parse_flag(text: Column) -> Column:
    """Parse "t" as true and "f" as false, returning null for any other input."""
    return F.when(text == "t", True).when(text == "f", False)


def true_fraction(condition: Column) -> Column:
    """Aggregate to the fraction of non-null values that are true, or null if all are null."""
    return F.avg(condition.cast("double"))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for the non-negative ratio of two bigints.

    Distinct ratios differ within 38 decimal places, so the key holds the integer part and the first
    39 decimal places, computed by long division. A double would round close ratios to one value.
    """
    base = F.lit(10**13).cast("decimal(14,0)")
    remainder = numerator
    digits = []
    for _ in range(4):
        digits.append(F.call_function("div", remainder, denominator))
        remainder = (remainder % denominator).cast("decimal(19,0)") * base
    return F.array(*digits)
