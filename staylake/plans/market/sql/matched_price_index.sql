-- A chained index of the price changes of listings present in consecutive snapshots.
WITH links AS (
    SELECT
        later.district, later.snapshot_date,
        count(earlier.price) AS matched_listings,
        geomean(later.price::DOUBLE / earlier.price) AS link_ratio
    FROM silver_listings AS later
    JOIN snapshot_steps USING (snapshot_date)
    LEFT JOIN silver_listings AS earlier
        ON earlier.listing_id = later.listing_id AND earlier.snapshot_date = previous_snapshot
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(link_ratio, 1))
    OVER (PARTITION BY district ORDER BY snapshot_date) AS price_index
FROM links
