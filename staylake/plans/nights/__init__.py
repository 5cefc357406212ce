"""Calendar reports on availability, occupancy and nightly prices.

The silver calendar has one row per listing and night, so a window partitioned by listing is
bounded by the length of the calendar, regardless of skew in the raw data.
"""
