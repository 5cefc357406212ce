"""Reports on the supply side: prices, hosts, listing types and amenities."""
