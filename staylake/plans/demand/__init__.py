"""Reports on demand and how weather affects it, using reviews as a proxy for stays."""
