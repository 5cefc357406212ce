"""Readers for raw tables, downloads and API responses, plus table writers."""
