"""Test helpers for building small input tables and comparing results."""

import gzip
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from itertools import product
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylake.catalog import build_reference_sql
from staylake.city import LINK_PREFIX
from staylake.plans.silver.cleaning import SOURCE_TYPES
from staylake.session import MAX_BROADCAST_BYTES_KEY, MAX_ROWS_PER_TASK_KEY
from staylake.sources.tables import RAW_SCHEMAS, raw_schema

DEFAULT_DATASETS = ("sample", "awkward", "empty")


class JobRun(NamedTuple):
    """The input directory, output directory and result of a job run."""

    job: str
    data_dir: str
    output_dir: Path
    dtypes: list[tuple[str, str]]
    result: pa.Table

    @property
    def rows(self) -> list[dict]:
        return self.result.to_pylist()

    def report(self, name: str) -> list[dict]:
        return pq.read_table(self.output_dir / "reports" / name).to_pylist()


def parametrize_job_runs(*jobs: str, on: Iterable[str] = DEFAULT_DATASETS):
    """Parametrize the ``run`` fixture with every combination of job and dataset."""
    return pytest.mark.parametrize(
        "run", list(product(jobs, on)), indirect=True, ids="-".join
    )


def with_low_size_thresholds(spark: SparkSession) -> SparkSession:
    """Return a new session in which operators use their large-table code paths on small inputs."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    session.conf.set(MAX_ROWS_PER_TASK_KEY, "20")
    return session


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def listing(listing_id: int, snapshot: str = "2024-07-06", **values) -> dict:
    """Build a raw listing row whose defaults pass cleaning; ``values`` overrides them."""
    return {
        "id": listing_id,
        "source_file": f"{snapshot}_listings.csv",
        "last_scraped": utc(f"{snapshot}T12:00"),
        "host_id": 1,
        "latitude": 52.5,
        "longitude": 13.4,
        "price": "$100.00",
        **values,
    }


def night(
    listing_id: int, stay_date: str, snapshot: str, available: str = "t", **values
) -> dict:
    return {
        "listing_id": listing_id,
        "source_file": f"{snapshot}_calendar.csv",
        "stay_date": day(stay_date),
        "available": available,
        **values,
    }


def make_review(review_id: int, snapshot: str, **values) -> dict:
    return {
        "review_id": review_id,
        "listing_id": 1,
        "source_file": f"{snapshot}_reviews.csv",
        "review_date": day("2024-01-03"),
        **values,
    }


def link(file_name: str, snapshot: str = "2023-06-03") -> str:
    return f"https://{LINK_PREFIX}{snapshot}/data/{file_name}"


def make_download(file_id: int, url: str, text: str, **values) -> dict:
    """Build a successful download row for ``text``; ``fetched_at`` increases with ``file_id``."""
    return {
        "file_id": file_id,
        "url": url,
        "fetched_at": datetime.fromtimestamp(1_700_000_000 + file_id, UTC),
        "http_status": 200,
        "payload": gzip.compress(text.encode()),
        **values,
    }


def make_listing_csv(*listing_ids: int, **cells: str) -> str:
    """Build a listings CSV whose records pass cleaning by default."""
    cells = {"latitude": "52.5", "longitude": "13.4", "price": '"$1,200.00"', **cells}
    records = [
        ",".join(
            {**cells, "id": str(listing_id)}.get(name, "") for name in SOURCE_TYPES
        )
        for listing_id in listing_ids
    ]
    return "\n".join([",".join(SOURCE_TYPES), *records])


def create_raw_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a raw table's schema; omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write raw table rows to a single Parquet file; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``data_dir``; tables with no rows given are written empty."""
    for name in RAW_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query over the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_reference_query(data_dir: Path | str, name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(data_dir, build_reference_sql(name)).to_pylist()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns or df.columns))
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows are equal, ignoring row order and floating-point rounding errors."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(actual[0], key=float_columns.__contains__)
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key([row[name] for name in sort_columns]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if not all(
            _is_close(actual_row[name], expected_row[name]) for name in sort_columns
        ):
            assert actual_row == expected_row


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def haversine_km(point1: tuple[float, float], point2: tuple[float, float]) -> float:
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, (math.sin((lat2 - lat1) / 2) ** 2 + lon_term) ** 0.5))
    )


def _to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(raw_schema(table)))


def _sort_key(values: Iterable) -> list[tuple]:
    def to_null_safe_key(value) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, _sort_key(value) if isinstance(value, (list, tuple)) else value)

    return [to_null_safe_key(value) for value in values]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
