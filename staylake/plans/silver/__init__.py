"""The silver layer: typed, cleaned tables with one row per key."""
