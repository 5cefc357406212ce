-- The readings whose price is at least 1.5 times, or at most half of, the reading before.
WITH readings AS (
    SELECT id AS listing_id, last_scraped, arg_max(amount, source_file) AS price
    FROM priced_listings
    WHERE passes
    GROUP BY ALL
)
SELECT
    listing_id, last_scraped,
    lag(price) OVER (PARTITION BY listing_id ORDER BY last_scraped) AS previous_price,
    price,
    price::DOUBLE / previous_price AS price_ratio,
    CASE WHEN price_ratio >= 1.5 THEN 'up' WHEN price_ratio <= 0.5 THEN 'down' END AS direction
FROM readings
QUALIFY direction IS NOT NULL
