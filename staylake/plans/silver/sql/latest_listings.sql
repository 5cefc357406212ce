-- Each listing's row from the last snapshot that has it.
SELECT * FROM silver_listings
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY listing_id)
