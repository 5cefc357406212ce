"""Expressions for snapshot URLs and the local file names derived from them.

URLs look like ``.../<snapshot date>/data/<table>.csv.gz``, and downloaded files are named
``<snapshot date>_<table>.csv.gz``. The snapshot date is not recorded anywhere else.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.dates import parse_date

ARCHIVE_SUFFIX = ".csv.gz"
SNAPSHOT_TABLES = ("listings", "reviews", "calendar", "neighbourhoods")


def extract_links(html: Column, prefix: str) -> Column:
    """Extract all HTTP(S) URLs under a host and path prefix, in order, ignoring case."""
    pattern = rf"""(?i)https?://{re.escape(prefix)}[^\s<>"']*"""
    return F.regexp_extract_all(html, F.lit(pattern), 0)


def is_archive(url: Column) -> Column:
    """Check whether the URL points to a gzipped CSV file."""
    return url.endswith(ARCHIVE_SUFFIX)


def file_name(url: Column) -> Column:
    """Return the last path segment of a URL."""
    return F.substring_index(url, "/", -1)


def extract_snapshot_segment(url: Column) -> Column:
    """Return the URL's snapshot date segment, or "unknown" if it has too few segments."""
    return F.coalesce(F.try_element_at(F.split(url, "/"), F.lit(-3)), F.lit("unknown"))


def local_name(url: Column) -> Column:
    """Return the date-prefixed name of the downloaded file."""
    return F.concat_ws("_", extract_snapshot_segment(url), file_name(url))


def unpacked_name(url: Column) -> Column:
    """Return the name of the downloaded file after decompression."""
    return F.replace(local_name(url), F.lit(".gz"))


def table_name(url: Column) -> Column:
    """Return the first of ``SNAPSHOT_TABLES`` found in the file name, or null if none match."""
    name = file_name(url)
    return F.coalesce(
        *(F.when(name.contains(table), table) for table in SNAPSHOT_TABLES)
    )


def parse_snapshot_date(url: Column) -> Column:
    """Parse the snapshot date from a URL, returning null if it has none."""
    return parse_date(extract_snapshot_segment(url))


def date_of_file(name: Column | str) -> Column:
    """Parse the snapshot date prefix of a file name, returning null if it has none."""
    return parse_date(F.substring(name, 1, 10))
