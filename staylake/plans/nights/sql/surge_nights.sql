-- Per night the listings that ask well above their median for that weekday.
SELECT
    stay_date,
    count(*) AS priced_listings,
    count(*) FILTER (price > 1.25 * usual) AS raised_listings,
    avg(price / usual) AS avg_uplift,
    4 * raised_listings >= priced_listings AS is_surge
FROM (
    SELECT *, median(price) OVER (PARTITION BY listing_id, isodow(stay_date)) AS usual
    FROM silver_calendar
    WHERE price IS NOT NULL
)
GROUP BY stay_date
