"""Ingestion of saved index pages and downloaded files into the raw and bronze layers."""
