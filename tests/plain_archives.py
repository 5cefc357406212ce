"""Naive reference implementation that parses downloaded archives sequentially, without Spark."""

import gzip
import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache

from staylake.plans.silver.cleaning import SOURCE_TYPES
from tests.support import read_rows

PLAIN_DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


@dataclass(frozen=True)
class SelectedDownload:
    """The latest valid download of a URL, or the latest attempt if none is valid."""

    url: str
    file_id: int
    fetched_at: datetime
    status: str
    attempts: int
    content: bytes | None

    @property
    def folder(self) -> str:
        return (["unknown"] * 2 + self.url.split("/"))[-3]

    @property
    def name(self) -> str:
        return self.url.split("/")[-1]

    @property
    def csv_name(self) -> str:
        return f"{self.folder}_{self.name}".replace(".gz", "")

    @property
    def snapshot_date(self) -> date | None:
        return as_date(self.folder)

    @property
    def table(self) -> str | None:
        tables = ("listings", "reviews", "calendar", "neighbourhoods")
        return next((table for table in tables if table in self.name), None)

    @property
    def header(self) -> list[str]:
        return next(iter(split_csv(self.content or b"")), [])

    @property
    def records(self) -> list[dict]:
        padding = [None] * len(self.header)
        return [
            dict(zip(self.header, cells + padding))
            for cells in split_csv(self.content)[1:]
        ]

    @property
    def is_loadable(self) -> bool:
        return self.table == "listings" and set(SOURCE_TYPES) <= set(self.header)


@cache
def chosen_files(folder: str) -> list[SelectedDownload]:
    attempts_by_url = defaultdict(list)
    for row in read_rows(folder, "archive_files"):
        status, content = _decompress_payload(row)
        priority = (status == "ok", row["fetched_at"])
        attempts_by_url[row["url"]].append((priority, row["file_id"], status, content))
    files = []
    for url, attempts in attempts_by_url.items():
        (_, fetched_at), file_id, status, content = max(attempts)
        files.append(
            SelectedDownload(url, file_id, fetched_at, status, len(attempts), content)
        )
    return files


def get_valid_table_files(folder: str) -> list[SelectedDownload]:
    return [file for file in chosen_files(folder) if file.status == "ok" and file.table]


def read_listing_records(folder: str) -> list[dict]:
    return [
        {
            "url": file.url,
            "snapshot_date": file.snapshot_date,
            **{name: record[name] for name in SOURCE_TYPES},
        }
        for file in chosen_files(folder)
        if file.is_loadable
        for record in file.records
    ]


def as_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


@cache
def split_csv(content: bytes) -> list[list[str | None]]:
    """Parse CSV bytes into rows of cells, skipping blank lines."""
    rows = []
    cells = []
    unquoted = ""
    quoted = None
    in_quotes = False
    for character in content.decode("utf-8-sig") + "\n":
        if character == '"':
            if not in_quotes:
                quoted = "" if quoted is None else quoted + '"'
            in_quotes = not in_quotes
        elif in_quotes:
            quoted += character
        elif character not in ",\n":
            unquoted += character
        else:
            is_blank_line = (
                character == "\n"
                and not cells
                and quoted is None
                and not unquoted.strip()
            )
            if not is_blank_line:
                cells.append(quoted or unquoted.strip() or None)
            if character == "\n" and cells:
                rows.append(cells)
                cells = []
            unquoted, quoted = "", None
    return rows


def _decompress_payload(download: dict) -> tuple[str, bytes | None]:
    if download["http_status"] != 200 or download["payload"] is None:
        return "failed", None
    if not download["payload"]:
        return "corrupt", None
    try:
        return "ok", gzip.decompress(download["payload"])
    except (OSError, EOFError, zlib.error):
        return "corrupt", None
