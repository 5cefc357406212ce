-- The free and taken listings of each night.
SELECT
    stay_date,
    count(*) AS listings,
    count(*) FILTER (is_available) AS available_listings,
    count(*) FILTER (NOT is_available) AS unavailable_listings,
    avg(price) FILTER (is_available) AS avg_available_price
FROM silver_calendar
GROUP BY stay_date
