"""Small synthetic raw tables with a high density of ties, nulls and malformed values."""

import json
import math
from datetime import timedelta
from random import Random

from staylake.functions.file_names import SNAPSHOT_TABLES
from staylake.plans.silver.cleaning import SCORE_NAMES, SOURCE_TYPES
from tests.support import day, make_download, link, listing, night, utc

SNAPSHOTS = ["2024-01-06", "2024-01-27", "2024-02-29", "2024-03-16", "2024-06-01"]
EXTREME_IDS = [-(2**63), 2**63 - 2, 2**63 - 1]
INVALID_SNAPSHOT_DATES = ["unknown", "2023-02-29", "2024-1-6"]
PRICES = [
    "$20.00",
    "$30.00",
    "$45",
    " $1,250.50 ",
    "60",
    "$60.00",
    "$61.25",
    "$90.00",
    "$10.01",
]
BAD_PRICES = [
    None,
    "",
    "$10.00",
    "-$5.00",
    "€85",
    "1e3",
    "NaN",
    "$55.",
    ".50",
    "70\n",
    "$1.2.3",
]
AMENITIES = [
    "Wifi",
    " wifi ",
    "KÜCHE",
    "küche",
    "Oven",
    'TV 40"',
    "Crib",
    "Pool",
    "",
    None,
]
BAD_AMENITIES = [
    None,
    "",
    "[]",
    '["Wifi", 5]',
    '["Wifi", "Ov',
    '["Wifi"] x',
    "['Wifi']",
    '"Wifi"',
]
EDGE_CASE_SCORES = [None, math.nan, -1.0, 0.0, 96.0]
PROPERTY_TYPES = [
    "Entire home",
    "ENTIRE condo",
    "Private room in villa",
    "Private  room",
    "Houseboat",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "[",
    '{"error":"x"}',
    "[]",
    "<html>",
    "[] x",
    "{} }",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    downloads = _generate_downloads(rng)
    listings = _listings(rng) + _make_extreme_listings()
    calendar_rows = _generate_calendar_rows(rng) + _make_extreme_calendar_rows()
    return {
        "listings": _add_skewed_duplicates(
            listings, "id", "source_file", "last_scraped"
        ),
        "listing_calendar": _add_skewed_duplicates(
            calendar_rows, "listing_id", "source_file", "stay_date"
        ),
        "listing_reviews": _add_skewed_duplicates(
            _reviews(rng), "review_id", "source_file"
        ),
        "neighbourhoods": _make_neighbourhoods(),
        "poi_responses": _generate_poi_responses(rng),
        "weather_responses": _generate_weather_responses(rng),
        "index_pages": _generate_pages(rng, [row["url"] for row in downloads]),
        "archive_files": downloads,
    }


def _sample_with_edge_cases(rng: Random, typical, *edge_cases):
    return typical if rng.random() < 0.85 else rng.choice(edge_cases)


def _add_skewed_duplicates(rows: list[dict], *key_columns: str) -> list[dict]:
    """Deduplicate by key, then repeat every tenth row and skew about a third of rows to one key."""
    unique_rows = list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )
    return unique_rows + unique_rows[::10] + unique_rows[:1] * (len(unique_rows) // 2)


def _random_source_file(rng: Random, snapshot: str, table: str) -> str:
    return f"{_sample_with_edge_cases(rng, snapshot, *INVALID_SNAPSHOT_DATES)}_{table}{rng.choice(['', '', '_b'])}.csv"


def _random_coordinates(rng: Random) -> tuple[float, float]:
    """Sample a point: a third are identical, most others are nearby, and a few are distant."""
    stddev = rng.choice([0, 0, 0.003, 0.003, 0.01, 0.08])
    return round(rng.gauss(52.51, stddev), 4), round(rng.gauss(13.4, stddev), 4)


def _listings(rng: Random) -> list[dict]:
    rows = []
    for listing_id in range(-3, 150):
        latitude, longitude = _random_coordinates(rng)
        base_fields = {
            "host_id": rng.choice(
                [1, 1, listing_id, listing_id // 3, listing_id // 3, None]
            ),
            "property_type": rng.choice(PROPERTY_TYPES),
            "neighbourhood_group_cleansed": rng.choice(
                ["Mitte"] * 4 + ["All", "Unknown", None]
            ),
            "amenities": json.dumps(rng.sample(AMENITIES, rng.randrange(8))),
            "price": rng.choice(PRICES),
        }
        for snapshot in rng.choices(SNAPSHOTS, k=rng.randrange(1, 9)):
            delay = timedelta(hours=rng.choice([0, 5, 71.99, 72, 1000]))
            scores = [4.8, 4.8, 4.9, 5.0, 4.79, 3.0]
            rows.append(
                {
                    **base_fields,
                    "id": listing_id,
                    "source_file": _random_source_file(rng, snapshot, "listings"),
                    "last_scraped": utc(snapshot) + delay,
                    "description": rng.choice([None, "", "a\n😀"]),
                    "host_id": _sample_with_edge_cases(
                        rng, base_fields["host_id"], listing_id + 1, None
                    ),
                    "host_is_superhost": rng.choice(["t", "t", "f", "f", "T", None]),
                    "host_response_rate": _sample_with_edge_cases(
                        rng, "100%", "N/A", "101%", "007%", "9 %"
                    ),
                    "host_acceptance_rate": _sample_with_edge_cases(
                        rng, "50%", "0%", "9" * 30 + "%", None
                    ),
                    "neighbourhood": rng.choice(
                        ["Bow", "Über", "bow", "Nowhere", None]
                    ),
                    "latitude": _sample_with_edge_cases(
                        rng, latitude, None, math.nan, 52.3, 52.7, 52.7001
                    ),
                    "longitude": _sample_with_edge_cases(
                        rng, longitude, None, 13.0, 13.8, 0.0, -0.0, longitude
                    ),
                    "room_type": rng.choice(["Private room", "All", "Unknown", None]),
                    "accommodates": _sample_with_edge_cases(
                        rng, rng.randrange(1, 7), 0, -1, None
                    ),
                    "beds": _sample_with_edge_cases(rng, 1, None, -2),
                    "amenities": _sample_with_edge_cases(
                        rng, base_fields["amenities"], *BAD_AMENITIES
                    ),
                    "price": _sample_with_edge_cases(
                        rng, base_fields["price"], *PRICES, *BAD_PRICES, "$90,000"
                    ),
                    "minimum_nights": _sample_with_edge_cases(
                        rng, 2, None, 0, 4, 28, 2**31 - 1
                    ),
                    "maximum_nights": _sample_with_edge_cases(
                        rng, 30, None, 1, 6, 7, 2**31 - 1
                    ),
                    "availability_365": rng.choice(
                        [None, 0, 1, 127, 128, 255, 256, 365, 366]
                    ),
                    "number_of_reviews": rng.choice([None, 0, 3, 3, -(2**31)]),
                    "reviews_per_month": _sample_with_edge_cases(
                        rng, 1.5, None, 0.0, -0.0, math.nan, math.inf
                    ),
                    **{
                        name: _sample_with_edge_cases(
                            rng, rng.choice(scores), *EDGE_CASE_SCORES
                        )
                        for name in SCORE_NAMES
                    },
                }
            )
    return rows


def _make_extreme_listings() -> list[dict]:
    overrides = {
        "accommodates": 2**31 - 1,
        "neighbourhood_group_cleansed": "",
        "property_type": "",
    }
    return [
        listing(
            listing_id,
            snapshot,
            host_id=listing_id,
            review_scores_rating=5.0,
            **overrides,
        )
        for listing_id in EXTREME_IDS
        for snapshot in SNAPSHOTS[::2]
    ]


def _make_extreme_calendar_rows() -> list[dict]:
    return [
        night(
            listing_id,
            date,
            "2024-01-07",
            available,
            host_id=listing_id,
            minimum_nights=2**31 - 1,
        )
        for listing_id in EXTREME_IDS
        for date, available in zip(
            ["1969-12-30", "1969-12-31", "1970-01-01", "2100-03-01"], "ftft"
        )
    ]


def _generate_calendar_rows(rng: Random) -> list[dict]:
    rows = []
    for listing_id in [*range(12), 999]:
        price = rng.choice(PRICES)
        for snapshot in rng.choices(SNAPSHOTS, k=5):
            source_file = _random_source_file(rng, snapshot, "calendar")
            offsets = rng.choice([range(80), range(5, 60), rng.sample(range(80), 70)])
            rows += [
                {
                    "listing_id": listing_id,
                    "host_id": _sample_with_edge_cases(rng, listing_id % 3, None, 7),
                    "source_file": source_file,
                    "stay_date": day(snapshot) + timedelta(offset),
                    "available": _sample_with_edge_cases(
                        rng, "tf"[offset // 6 % 2], "t", "f", "x", None
                    ),
                    "price": _sample_with_edge_cases(rng, price, *PRICES, *BAD_PRICES),
                    "minimum_nights": _sample_with_edge_cases(rng, 3, None, 4),
                    "maximum_nights": _sample_with_edge_cases(rng, 3, None, 2),
                }
                for offset in offsets
            ]
    return rows


def _reviews(rng: Random) -> list[dict]:
    review_dates = [
        day("2022-09-01") + timedelta(offset)
        for offset in [*range(100), *range(170, 620)]
    ]
    return [
        {
            "review_id": rng.randrange(900),
            "listing_id": rng.choice(
                [5, rng.randrange(200), rng.randrange(20), 5, None]
            ),
            "source_file": _random_source_file(rng, rng.choice(SNAPSHOTS), "reviews"),
            "review_date": _sample_with_edge_cases(rng, rng.choice(review_dates), None),
            "reviewer_id": _sample_with_edge_cases(rng, rng.randrange(300), None),
            "review_text": rng.choice([None, "", "gut\r\nsehr gut"]),
        }
        for _ in range(1500)
    ]


def _make_neighbourhoods() -> list[dict]:
    west = 13.390013
    east = 13.410017
    south = 52.500011
    north = 52.521019
    concave_vertex = (13.400031, 52.511013)
    polygons = {
        "Bow": [(west, south), (east, north), (east, south), (west, north)],
        "Über": [
            (west, south),
            (east, south),
            concave_vertex,
            (east, north),
            (west, north),
        ],
        "Ünter": [
            (-170.0, -80.0),
            (13.450011, -80.0),
            (13.450011, 80.0),
            (-170.0, 80.0),
        ],
        "A line": [(west, south), (east, north)],
        "A gap": [(13.0, 52.0), (14.0, 52.0), (14.0, None), (13.0, 53.0)],
        "A NaN": [(13.0, 52.0), (14.0, 52.0), (math.nan, 53.0), (13.0, 53.0)],
    }
    return [{"neighbourhood": "A void"}] + [
        {
            "neighbourhood": name,
            "neighbourhood_group": None if name == "Bow" else "Mitte",
            "boundary": [{"lon": lon, "lat": lat} for lon, lat in vertices],
        }
        for name, vertices in polygons.items()
    ]


def _generate_response(rng: Random, response_id: int, body, fetched_at) -> dict:
    payload = json.dumps(body)
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "http_status": _sample_with_edge_cases(rng, 200, None, 500),
        "payload": _sample_with_edge_cases(
            rng,
            payload,
            *MALFORMED_PAYLOADS,
            payload[:-1],
            payload + "]",
            f" {payload}\n",
        ),
    }


def _drop_random_fields(rng: Random, record: dict) -> dict:
    return {name: value for name, value in record.items() if rng.random() < 0.95}


def _generate_poi_responses(rng: Random) -> list[dict]:
    def generate_poi() -> dict:
        extreme_coordinates = [
            (90, 0),
            (89.9995, 77),
            (89.9995, -100),
            (0, 180),
            (0, -179.9995),
            (0.001, 179.9999),
        ]
        latitude, longitude = _sample_with_edge_cases(
            rng,
            _random_coordinates(rng),
            *extreme_coordinates,
            (91, 13),
            ("52.5", 13.4),
        )
        kinds = [
            "museums",
            " Museums",
            "nightlife",
            "architecture",
            "parks",
            "food",
            "",
            "bars",
        ]
        record = {
            "xid": _sample_with_edge_cases(
                rng, f"P{rng.randrange(120)}", None, "", "Ö", "p1"
            ),
            "name": rng.choice(["Hall", "", None]),
            "rate": _sample_with_edge_cases(
                rng, rng.choice([3, 3, 1, 7]), "3", 3.5, None, True
            ),
            "kinds": _sample_with_edge_cases(
                rng, ",".join(rng.choices(kinds, k=3)), None, ""
            ),
            "point": _sample_with_edge_cases(
                rng, {"lon": longitude, "lat": latitude}, None, {"lat": 52.5}, 4
            ),
        }
        return _drop_random_fields(rng, record)

    rows = []
    for response_id in range(45):
        body = [generate_poi() for _ in range(9)] + _sample_with_edge_cases(
            rng, [], [5], [None]
        )
        fetched_at = utc("2024-01-31T23:30") + timedelta(hours=rng.randrange(3))
        bbox = dict.fromkeys(("lon_min", "lat_min", "lon_max", "lat_max"), 0.0)
        rows.append({**_generate_response(rng, response_id, body, fetched_at), **bbox})
    return rows


def _generate_weather_responses(rng: Random) -> list[dict]:
    def generate_observation(date) -> dict:
        timestamp = f"{date}T{rng.randrange(24):02}:{_sample_with_edge_cases(rng, '00:00', '30:00', '00')}"
        fields = {
            "timestamp": timestamp
            + _sample_with_edge_cases(rng, "+00:00", "Z", "+05:30", "-02:00", "", "x"),
            "temperature": _sample_with_edge_cases(
                rng, rng.randrange(-99, 200) / 20, None, "4", -0.04, 7
            ),
            "precipitation": _sample_with_edge_cases(
                rng, rng.choice([0.0, 0.2, 1.5]), None, "1", -1
            ),
            "condition": rng.choice(
                ["dry", "rain", "Rain", "Unknown", "Unknown", None]
            ),
        }
        return _sample_with_edge_cases(
            rng, _drop_random_fields(rng, fields), fields, None, 3
        )

    rows = []
    for response_id in range(120):
        date = day("2024-02-20") + timedelta(rng.randrange(30))
        body = {
            "weather": _sample_with_edge_cases(
                rng, [generate_observation(date) for _ in range(12)], [], None, {}
            )
        }
        fetched_at = utc(str(date)) + timedelta(
            hours=rng.choice([23.9, 24, 24, 47.9, 48])
        )
        site = {
            "site_id": rng.choice([1, 1, 2]),
            "lat": 52.5,
            "lon": 13.4,
            "request_date": date,
        }
        rows.append({**_generate_response(rng, response_id, body, fetched_at), **site})
    return rows


def _generate_csv(rng: Random, columns: list[str]) -> str:
    typical_values = {
        "latitude": "52.5",
        "longitude": " 13.4 ",
        "price": '"$1,200.00"',
        "day": "2023-01-31",
    }
    edge_cases = [
        "",
        '""',
        "2.9",
        "-0.5",
        "16+",
        "9" * 11,
        "9" * 40,
        '" a,\r\n""b"" "',
        '"c\\"',
        "é",
    ]
    lines = [
        ",".join(_sample_with_edge_cases(rng, name, f' "{name}" ') for name in columns)
    ]
    for _ in range(rng.randrange(8)):
        fields = [
            _sample_with_edge_cases(rng, typical_values.get(name, "4"), *edge_cases)
            for name in columns
        ]
        record = _sample_with_edge_cases(
            rng, fields, fields[:-1], [*fields, "x"], [], ["  "], ["", ""]
        )
        lines.append(",".join(record))
    line_sep = rng.choice(["\n", "\r\n"])
    return line_sep.join(lines) + rng.choice([line_sep, "", f"{line_sep}  "])


def _generate_downloads(rng: Random) -> list[dict]:
    names = ["listings-1", "listings-2", "listings_reviews", *SNAPSHOT_TABLES[1:]]
    urls = [link(f"{name}.csv.gz", date) for name in names for date in SNAPSHOTS[:3]]
    urls += [url.replace("https", "http") for url in urls[:2]]
    urls += [
        "listings.csv.gz",
        "_x/y/[listings] ?%.gz.csv.gz",
        link("Listings.csv.gz"),
        link(""),
    ]
    rows = []
    for file_id in range(-2, 50):
        url = rng.choice(urls)
        columns = rng.sample(["day", "note", "count"], rng.randrange(1, 4))
        if "listings" in url:
            columns += rng.sample(
                list(SOURCE_TYPES), _sample_with_edge_cases(rng, 21, 20)
            )
        row = make_download(
            file_id, url, _sample_with_edge_cases(rng, _generate_csv(rng, columns), "")
        )
        valid_payload = row["payload"]
        truncated = valid_payload[:-3]
        bad_checksum = valid_payload[:-8] + b"x" * 8
        row["payload"] = _sample_with_edge_cases(
            rng, valid_payload, None, b"", b"<html>", truncated, bad_checksum
        )
        row["http_status"] = _sample_with_edge_cases(rng, 200, None, 404)
        row["fetched_at"] = utc(rng.choice(SNAPSHOTS))
        rows.append(row)
    return rows


def _generate_pages(rng: Random, urls: list[str]) -> list[dict]:
    def generate_link_snippet() -> str:
        url = rng.choice(urls)
        url = _sample_with_edge_cases(
            rng, url, url.upper(), f"{url}?x=1", url.replace("data.", "dataX", 1)
        )
        return rng.choice(['<a href="{}">', "'{}'", "{}\t", "{} ", "<{}>"]).format(url)

    return [
        {
            "page_id": page_id,
            "url": "https://stays.example/",
            "fetched_at": utc(rng.choice(SNAPSHOTS)),
            "html": _sample_with_edge_cases(
                rng, "".join(generate_link_snippet() for _ in range(9)), None, ""
            ),
        }
        for page_id in range(20)
    ]
