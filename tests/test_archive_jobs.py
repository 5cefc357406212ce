"""Test the archive jobs against a pure-Python reference that parses the same downloads."""

import re
from collections import Counter, defaultdict

import numpy as np

from staylake.plans.ingest.archived import RAW_KEYS
from staylake.plans.silver.cleaning import SOURCE_TYPES
from staylake.plans.silver.storage import SOURCES
from staylake.sources.tables import raw_schema, read_raw
from tests.plain_archives import (
    PLAIN_DECIMAL,
    as_date,
    chosen_files,
    get_valid_table_files,
    read_listing_records,
)
from tests.support import (
    assert_same_rows,
    parametrize_job_runs,
    read_rows,
    collect_rows,
    run_reference_query,
    utc,
    write_tables,
)

INTEGER_BITS = {"int": 32, "bigint": 64}


def parse_cell(
    column: str, cell: str | None, column_types=SOURCE_TYPES
) -> tuple[object, str | None]:
    """Parse a cell as text or a number, returning the value and any cast failure reason."""
    data_type = column_types[column]
    if cell is None or data_type == "string":
        return cell, None
    text = re.sub("[$,]", "", cell).strip(" ") if column == "price" else cell
    if not PLAIN_DECIMAL.fullmatch(text):
        return None, "not_a_number"
    if data_type in INTEGER_BITS:
        int_value = int(text.partition(".")[0])
        limit = 2 ** (INTEGER_BITS[data_type] - 1)
        return (
            (int_value, None) if -limit <= int_value < limit else (None, "out_of_range")
        )
    in_range = data_type == "double" or abs(float(text)) <= float(
        np.finfo(np.float32).max
    )
    return float(text) if in_range else None, None


def infer_column_types(data_dir: str) -> dict[tuple[str, str], str]:
    values_by_column = defaultdict(set)
    for file in get_valid_table_files(data_dir):
        records = file.records
        for name in file.header:
            values_by_column[file.table, name] |= {
                record[name] for record in records
            } - {None}
    type_checks = {
        "integer": re.compile("-?[0-9]+").fullmatch,
        "decimal": PLAIN_DECIMAL.fullmatch,
        "date": as_date,
    }
    return {
        column: next(
            (
                data_type
                for data_type, check in type_checks.items()
                if values and all(map(check, values))
            ),
            "string",
        )
        for column, values in values_by_column.items()
    }


def get_expected_archive_rows(data_dir: str, table: str) -> list[dict]:
    """Return a snapshot table's typed records, deduplicated by key.

    Keep the row with the most non-null values, breaking ties by the smallest row.
    Drop rows with a null in any key column.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in raw_schema(SOURCES[table])
    }

    def cast_cell(file, name: str, cell: str | None):
        if column_types[name] == "date":
            return as_date(cell or "")
        if column_types[name] == "timestamp":
            return utc(cell) if cell else file.fetched_at
        return (
            file.csv_name
            if name == "source_file"
            else parse_cell(name, cell, column_types)[0]
        )

    rows = [
        {name: cast_cell(file, name, record.get(name)) for name in column_types}
        for file in get_valid_table_files(data_dir)
        if file.table == table and (file.is_loadable or table != "listings")
        for record in file.records
    ]
    rows.sort(
        key=lambda row: [(value is not None, value) for value in row.values()],
        reverse=True,
    )
    rows.sort(key=lambda row: sum(value is not None for value in row.values()))
    rows_by_key = {tuple(row[name] for name in RAW_KEYS[table]): row for row in rows}
    return [row for key, row in rows_by_key.items() if None not in key]


def count_row_occurrences(run) -> Counter:
    return Counter(tuple(row.values()) for row in run.rows)


@parametrize_job_runs("unpack_archives")
def test_unpacks_latest_valid_download_per_url(run):
    files = chosen_files(run.data_dir)
    assert count_row_occurrences(run) == Counter(
        (
            file.url,
            file.file_id,
            file.status,
            file.attempts,
            file.csv_name,
            file.snapshot_date,
            len(file.content) if file.status == "ok" else None,
        )
        for file in files
    )
    unpacked = sorted(
        path.read_bytes() for path in run.output_dir.glob("raw/csv/*/*/*")
    )
    assert unpacked == sorted(file.content for file in files if file.status == "ok")


@parametrize_job_runs("bronze_archive_listings")
def test_bronze_contains_all_records_from_loadable_listing_files(run):
    assert_same_rows(run.rows, read_listing_records(run.data_dir))


@parametrize_job_runs("bronze_archive_listings")
def test_reports_skipped_listing_files_with_missing_columns(run):
    reported = {
        row["url"]: row["missing_columns"]
        for row in run.report("skipped_listing_files")
    }
    assert reported == {
        file.url: (
            [name for name in SOURCE_TYPES if name not in file.header]
            if file.status == "ok"
            else None
        )
        for file in chosen_files(run.data_dir)
        if file.table == "listings" and not file.is_loadable
    }


@parametrize_job_runs("ingest_listing_archives")
def test_ingestion_exports_valid_records_from_manifest_files(run, tmp_path):
    manifest_urls = {
        row["link"] for row in run_reference_query(run.data_dir, "download_manifest")
    }
    records = [
        record
        for record in read_listing_records(run.data_dir)
        if record["url"] in manifest_urls
    ]
    typed_rows = [
        {name: parse_cell(name, record[name])[0] for name in SOURCE_TYPES}
        | {"price": record["price"], "description": record["url"]}
        | {"source_file": str(record["snapshot_date"])}
        for record in records
    ]
    expected = run_reference_query(
        write_tables(tmp_path, listings=typed_rows), "passing_listings"
    )
    for row in expected:
        raw = row.pop("raw")
        row.update(url=raw["description"], snapshot_date=raw["snapshot_date"])

    assert_same_rows(run.rows, expected)
    if records:
        counts = {"rows_loaded": len(records), "rows_exported": len(expected)}
        assert run.report("archive_listings_counts") == [counts]


@parametrize_job_runs("load_archived_snapshots")
def test_loads_archived_snapshots_into_typed_raw_tables(spark, run):
    counts = Counter()
    for table in RAW_KEYS:
        expected = get_expected_archive_rows(run.data_dir, table)
        actual = collect_rows(
            read_raw(spark, f"{run.output_dir}/archived", SOURCES[table])
        )
        assert_same_rows(actual, expected)
        counts.update((table, as_date(row["source_file"][:10])) for row in expected)
    assert count_row_occurrences(run) == Counter(
        (*group, count) for group, count in counts.items()
    )


@parametrize_job_runs("long_price_trend")
def test_long_price_trend_includes_archived_and_recent_snapshots(run, tmp_path):
    listings = get_expected_archive_rows(run.data_dir, "listings") + read_rows(
        run.data_dir, "listings"
    )
    expected = run_reference_query(
        write_tables(tmp_path, listings=listings), "price_trend"
    )
    assert_same_rows(run.rows, expected)


@parametrize_job_runs("archive_cast_failures")
def test_reports_all_cast_failures(run):
    urls_by_failure = defaultdict(list)
    for record in read_listing_records(run.data_dir):
        for name in SOURCE_TYPES:
            if reason := parse_cell(name, record[name])[1]:
                urls_by_failure[name, record[name], reason].append(record["url"])
    assert count_row_occurrences(run) == Counter(
        (*key, len(urls), len(set(urls))) for key, urls in urls_by_failure.items()
    )


@parametrize_job_runs("archive_schema_drift")
def test_tracks_schema_drift_across_snapshots(run):
    headers_by_date = defaultdict(list)
    for file in get_valid_table_files(run.data_dir):
        if file.table == "listings" and file.snapshot_date:
            headers_by_date[file.snapshot_date].append(file.header)
    change_types = {(False, True): "added", (True, False): "dropped"}
    expected = Counter()
    for name in {
        name
        for headers in headers_by_date.values()
        for header in headers
        for name in header
    }:
        was_present = None
        for date, headers in sorted(headers_by_date.items()):
            files_with_column = sum(name in header for header in headers)
            change = (
                None
                if was_present is None
                else change_types.get((was_present, files_with_column > 0), "same")
            )
            expected[
                date,
                name,
                len(headers),
                files_with_column,
                name in SOURCE_TYPES,
                change,
            ] += 1
            was_present = files_with_column > 0
    assert count_row_occurrences(run) == expected


@parametrize_job_runs("archive_column_types")
def test_infers_narrowest_type_per_column(run):
    column_types = infer_column_types(run.data_dir)
    assert count_row_occurrences(run) == Counter(
        (*column, data_type) for column, data_type in column_types.items()
    )


@parametrize_job_runs("profile_archive_tables")
def test_profiles_table_sizes_and_column_types(run):
    column_types = infer_column_types(run.data_dir)
    column_counts = Counter(table for table, _ in column_types)
    file_counts, row_counts = Counter(), Counter()
    for file in get_valid_table_files(run.data_dir):
        file_counts[file.table] += 1
        row_counts[file.table] += len(file.records)
    type_counts = Counter(
        (table, data_type) for (table, _), data_type in column_types.items()
    )

    assert count_row_occurrences(run) == Counter(
        (
            table,
            data_type,
            count,
            file_counts[table],
            row_counts[table],
            column_counts[table],
        )
        for (table, data_type), count in type_counts.items()
    )
    assert len(run.report("archive_columns")) == len(column_types)
    assert {row["table_name"] for row in run.report("archive_preview")} == set(
        +row_counts
    )


@parametrize_job_runs("preview_archive_tables")
def test_preview_shows_up_to_three_source_records_per_table(run):
    preview_records = defaultdict(dict)
    source_records = defaultdict(list)
    for row in run.rows:
        preview_records[row["table_name"], row["position"]][row["column_name"]] = row[
            "cell"
        ]
    for file in get_valid_table_files(run.data_dir):
        source_records[file.table] += file.records
    assert set(preview_records) == {
        (table, position)
        for table, records in source_records.items()
        for position, _ in enumerate(records[:3], 1)
    }
    assert all(
        record in source_records[table]
        for (table, _), record in preview_records.items()
    )


@parametrize_job_runs("resume_archive_ingest")
def test_resumed_load_matches_uninterrupted_load(run):
    def get_expected_row(file) -> tuple:
        if file.is_loadable:
            return file.url, file.file_id, "loaded", len(file.records)
        return (
            file.url,
            file.file_id,
            "rejected" if file.status == "ok" else "unusable",
            0,
        )

    files = [file for file in chosen_files(run.data_dir) if file.table == "listings"]
    assert count_row_occurrences(run) == Counter(map(get_expected_row, files))


@parametrize_job_runs("stream_archive_ingest")
def test_streaming_ingest_keeps_latest_valid_download_per_url(run):
    assert count_row_occurrences(run) == Counter(
        (file.url, file.table, file.snapshot_date, file.file_id, len(file.records))
        for file in get_valid_table_files(run.data_dir)
    )


@parametrize_job_runs("silver_neighbourhoods")
def test_assigns_most_frequent_district_to_each_neighbourhood(run):
    assignments = defaultdict(set)
    for file in get_valid_table_files(run.data_dir):
        for record in file.records if file.table == "neighbourhoods" else ():
            key = file.snapshot_date, record.get("neighbourhood")
            assignments[key].add((file.url, record.get("neighbourhood_group")))
    current_by_name = {
        row["neighbourhood"]: row for row in read_rows(run.data_dir, "neighbourhoods")
    }

    def get_expected_row(date, name: str) -> dict:
        district_counts = Counter(
            district for _, district in assignments[date, name] if district
        )
        return {
            "snapshot_date": date,
            "neighbourhood": name,
            "district": max(
                sorted(district_counts), key=district_counts.get, default="Unknown"
            ),
            "is_disputed": len(district_counts) > 1,
            "files": len({url for url, _ in assignments[date, name]}),
            "current_district": current_by_name.get(name, {}).get(
                "neighbourhood_group"
            ),
            "boundary": current_by_name.get(name, {}).get("boundary"),
        }

    assert_same_rows(
        run.rows, [get_expected_row(*key) for key in assignments if None not in key]
    )


@parametrize_job_runs("scheduled_dashboard_refresh")
def test_dashboard_refresh_includes_raw_and_downloaded_listings(run, tmp_path):
    silver_rows = run_reference_query(run.data_dir, "silver_listings")
    existing_keys = {(row["snapshot_date"], row["listing_id"]) for row in silver_rows}
    candidates = defaultdict(list)
    for file in chosen_files(run.data_dir):
        for position, record in enumerate(file.records if file.is_loadable else ()):
            typed_row = {
                name: parse_cell(name, record[name])[0] for name in SOURCE_TYPES
            }
            priority = (
                sum(value is not None for value in typed_row.values()),
                file.file_id,
                -position,
            )
            typed_row |= {
                "price": record["price"],
                "host_is_superhost": record.get("host_is_superhost"),
                "source_file": str(file.snapshot_date),
                "last_scraped": utc("2999-01-01"),
            }
            candidates[file.snapshot_date, typed_row["id"]].append(
                (priority, typed_row)
            )
    new_rows = [
        max(candidates[key])[1]
        for key in candidates.keys() - existing_keys
        if None not in key
    ]
    combined_dir = write_tables(
        tmp_path, listings=read_rows(run.data_dir, "listings") + new_rows
    )
    assert_same_rows(run.rows, run_reference_query(combined_dir, "dashboard_cube"))
