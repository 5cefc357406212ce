-- Prices per snapshot, by category and overall.
SELECT
    *,
    lag(avg_price) OVER (PARTITION BY property_category ORDER BY snapshot_date)
        AS previous_avg_price,
    avg_price / previous_avg_price AS price_ratio
FROM (
    SELECT
        snapshot_date, coalesce(property_category, 'All') AS property_category,
        count(*) AS listings, avg(price::DOUBLE) AS avg_price, median(price::DOUBLE) AS median_price
    FROM silver_listings
    GROUP BY snapshot_date, ROLLUP (property_category)
)
