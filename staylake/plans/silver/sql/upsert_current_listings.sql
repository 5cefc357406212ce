-- The current state of every listing ever seen.
SELECT
    listing_id, first_seen, snapshot_date AS last_seen, snapshots,
    host_id, district, property_subtype, price, minimum_nights, rating_score,
    snapshot_date = max(snapshot_date) OVER () AS is_active
FROM latest_listings
JOIN (
    SELECT listing_id, min(snapshot_date) AS first_seen, count(*)::INT AS snapshots
    FROM silver_listings
    GROUP BY listing_id
) USING (listing_id)
