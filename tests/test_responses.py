"""Valid JSON is parsed in full and malformed JSON is rejected. The payloads are synthetic."""

import pytest

from staylake.plans.demand.weather_lookup import yesterday_weather_lookup
from staylake.plans.quality.raw_tables import api_response_audit
from staylake.plans.silver.places import silver_pois
from staylake.plans.silver.weather import silver_weather
from tests.support import day, utc, collect_sorted_tuples, write_tables

WEATHER_JSON_FRAGMENT = (
    '"weather":[{"timestamp":"2024-07-30T00:00:00+00:00","temperature":18.5}]'
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    def make_responses(*payloads: str) -> list[dict]:
        defaults = dict(
            fetched_at=utc("2024-07-31"),
            request_date=day("2024-07-30"),
            http_status=200,
        )
        return [
            {**defaults, "response_id": i, "site_id": i, "payload": payload}
            for i, payload in enumerate(payloads)
        ]

    return write_tables(
        tmp_path_factory.mktemp("responses"),
        poi_responses=make_responses(
            '[{"xid":"A","name":"x"},{"xid":"B","note":1,"note":2}]',
            '[{"xid":"C"}],1] junk',
            '[{"xid":"D"}],null]',
        ),
        weather_responses=make_responses(
            "{" + WEATHER_JSON_FRAGMENT + ',"sources":[{"id":1,"id":1}]}',
            "{" + WEATHER_JSON_FRAGMENT + "},1] junk",
        ),
    )


def test_poi_parsing_accepts_duplicate_keys_and_rejects_malformed_json(spark, data_dir):
    assert collect_sorted_tuples(silver_pois(spark, data_dir), "xid") == [
        ("A",),
        ("B",),
    ]


def test_weather_parsing_accepts_duplicate_keys_and_rejects_malformed_json(
    spark, data_dir
):
    assert collect_sorted_tuples(
        silver_weather(spark, data_dir), "site_id", "temperature"
    ) == [(0, 18.5)]
    lookups_df = yesterday_weather_lookup(spark, data_dir)
    assert collect_sorted_tuples(lookups_df, "response_id", "outcome") == [
        (0, "ok"),
        (1, "unreadable"),
    ]


def test_audit_distinguishes_duplicate_keys_from_malformed_json(spark, data_dir):
    assert collect_sorted_tuples(
        api_response_audit(spark, data_dir), "service", "outcome", "responses"
    ) == [
        ("poi", "ok", 1),
        ("poi", "unreadable", 2),
        ("weather", "ok", 1),
        ("weather", "unreadable", 1),
    ]
