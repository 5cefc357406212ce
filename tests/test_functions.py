"""Tests for column expressions on synthetic dirty and malformed strings."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from staylake.functions import dates, file_names, numbers
from staylake.functions.text import amenity_set
from tests.support import day, create_df, utc, collect_sorted_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input string to its expected value."""

    def check_cases(expression, cases: dict) -> None:
        df = create_df(spark, "text string", zip(cases))
        assert (
            dict(
                collect_sorted_tuples(df.withColumn("value", expression(F.col("text"))))
            )
            == cases
        )

    return check_cases


@pytest.mark.parametrize("data_type", ["float", "double"])
def test_parse_money_requires_decimal_after_stripping_dollar_signs_and_commas(
    check, data_type
):
    valid_cases = {"$1,250.50": 1250.5, " 120 ": 120, "-$5.00": -5, "$0": 0, "0012": 12}
    invalid = [
        None,
        "",
        "$",
        "€85",
        "on request",
        "1e3",
        "5f",
        "5.",
        ".5",
        "5\n",
        "a\n5",
        "٥",
    ]
    non_finite = ["NaN", "Infinity", "9" * 400]
    check(
        lambda text: numbers.parse_money(text, data_type),
        valid_cases | dict.fromkeys(invalid + non_finite),
    )


def test_integer_parsing_truncates_decimals_and_rejects_overflow(check):
    cases = {
        "2.9": 2,
        "-0.5": 0,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "16+": None,
    }
    check(lambda text: numbers.parse_number(text, "int"), cases)


def test_parse_percent_accepts_only_integers_up_to_100(check):
    invalid = ["101%", "N/A", "9 %", "93", "9.5%", "9" * 30 + "%", None]
    check(
        numbers.parse_percent,
        {"93%": 93, "007%": 7, "100%": 100} | dict.fromkeys(invalid),
    )


def test_file_date_requires_valid_date_prefix(check):
    invalid = ["2023-02-29_x.csv", "2024-7-6 x.csv", "unknown_listings.csv", "2024", ""]
    cases = {"2024-02-29_listings.csv": day("2024-02-29")} | dict.fromkeys(invalid)
    check(file_names.date_of_file, cases)


def test_parse_instant_requires_utc_offset(check):
    equivalent = [
        "2024-07-30T12:00:00Z",
        "2024-07-30T14:00+02:00",
        "2024-07-30T06:30:00.000-0530",
    ]
    invalid = ["2024-07-30T12:00:00", "2024-07-30", "2024-07-32T12:00:00Z", "noon"]
    cases = dict.fromkeys(equivalent, utc("2024-07-30T12:00")) | dict.fromkeys(invalid)
    check(dates.parse_instant, cases)


def test_unpacked_name_combines_snapshot_and_file_name(check):
    cases = {
        "https://host/city/2023-06-03/data/listings.csv.gz": "2023-06-03_listings.csv",
        "data/listings.csv.gz": "unknown_listings.csv",
        "a.gz/b/c.gz.csv.gz": "a_c.csv",
    }
    check(file_names.unpacked_name, cases)


def test_extract_links_matches_anywhere_and_preserves_case(check):
    cases = {
        '<a href="HTTP://A.b/c/x.gz">http://a.b/c/</a>': [
            "HTTP://A.b/c/x.gz",
            "http://a.b/c/",
        ],
        "https://aXb/c/x https://a.b/d/x": [],
    }
    check(lambda html: file_names.extract_links(html, "a.b/c/"), cases)


def test_amenity_set_deduplicates_and_is_empty_for_malformed_input(check):
    cases = {
        r'["Wifi", " wifi ", null, "", "KÜCHE", "TV 40\""]': [
            "küche",
            'tv 40"',
            "wifi",
        ],
        "[" + '"a", ' * 50_000 + '"b"]': ["a", "b"],
    }
    malformed = [
        None,
        "",
        '["Wifi", "Ov',
        '["Wifi", 5]',
        '"Wifi"',
        "['Wifi']",
        '["Wifi"] x',
    ]
    check(amenity_set, cases | {text: [] for text in malformed})


def test_fraction_sort_key_preserves_order_beyond_double_precision(spark):
    large_int = 10**17
    fractions = [
        (large_int, large_int + 1),
        (large_int + 1, large_int + 2),
        (1, 3),
        (2, 6),
        (0, 5),
        (7, 1),
    ]
    df = create_df(spark, "top bigint, bottom bigint", fractions)
    sort_key = numbers.fraction_sort_key(F.col("top"), F.col("bottom"))
    keyed_rows = collect_sorted_tuples(df.withColumn("key", sort_key))
    for *left, left_key in keyed_rows:
        for *right, right_key in keyed_rows:
            assert (left_key < right_key) == (Fraction(*left) < Fraction(*right))
