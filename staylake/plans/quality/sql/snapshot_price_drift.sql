-- The Kolmogorov-Smirnov distance between a category's prices in consecutive snapshots.
WITH comparisons AS (
    SELECT
        property_category, snapshot_date,
        lag(snapshot_date) OVER in_order AS previous_date,
        count(*) AS listings,
        lag(count(*)) OVER in_order AS previous_listings
    FROM silver_listings
    GROUP BY property_category, snapshot_date
    WINDOW in_order AS (PARTITION BY property_category ORDER BY snapshot_date)
    QUALIFY previous_date IS NOT NULL
),
gaps AS (
    SELECT pair.*, abs(
        count(*) FILTER (listing.snapshot_date > previous_date) OVER up_to / listings
        - count(*) FILTER (listing.snapshot_date = previous_date) OVER up_to / previous_listings
    ) AS gap
    FROM comparisons AS pair
    JOIN silver_listings AS listing ON listing.property_category = pair.property_category
        AND listing.snapshot_date IN (pair.snapshot_date, previous_date)
    WINDOW up_to AS (PARTITION BY pair.property_category, pair.snapshot_date ORDER BY price)
)
SELECT * EXCLUDE (gap), max(gap) AS ks_distance FROM gaps GROUP BY ALL
