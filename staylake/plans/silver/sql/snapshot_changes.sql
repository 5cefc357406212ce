-- The listings added, removed and changed from each snapshot to the next.
WITH earlier AS (
    SELECT step.snapshot_date, listing.* EXCLUDE (snapshot_date)
    FROM silver_listings AS listing
    JOIN snapshot_steps AS step ON listing.snapshot_date = step.previous_snapshot
),
later AS (SELECT * FROM silver_listings QUALIFY snapshot_date > min(snapshot_date) OVER ())
SELECT
    snapshot_date, listing_id,
    CASE
        WHEN earlier.price IS NULL THEN 'added'
        WHEN later.price IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    CASE WHEN change_type = 'changed' THEN list_where(
        ['amenities', 'host_id', 'minimum_nights', 'price', 'rating_score'],
        [
            earlier.amenities IS DISTINCT FROM later.amenities,
            earlier.host_id IS DISTINCT FROM later.host_id,
            earlier.minimum_nights IS DISTINCT FROM later.minimum_nights,
            earlier.price IS DISTINCT FROM later.price,
            earlier.rating_score IS DISTINCT FROM later.rating_score
        ]
    ) ELSE [] END AS changed_columns,
    earlier.price AS old_price,
    later.price AS new_price
FROM earlier
FULL JOIN later USING (snapshot_date, listing_id)
WHERE change_type <> 'changed' OR len(changed_columns) > 0
