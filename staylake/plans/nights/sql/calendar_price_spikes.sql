-- Nights priced at over four times or under a quarter of the median of the nights around them.
SELECT
    listing_id, stay_date, price,
    (count(*) OVER around)::INT AS neighbours,
    median(price) OVER around AS usual_price,
    price / usual_price AS price_ratio,
    CASE WHEN price > 4 * usual_price THEN 'spike' WHEN price < usual_price / 4 THEN 'dip' END
        AS direction
FROM silver_calendar
WHERE price IS NOT NULL
WINDOW around AS (
    PARTITION BY listing_id ORDER BY stay_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY neighbours >= 5 AND direction IS NOT NULL
