-- Availability and asking prices per district and month.
WITH months AS (
    SELECT
        district, date_trunc('month', stay_date)::DATE AS stay_month,
        count(DISTINCT listing_id) AS listings,
        count(*) AS nights,
        count(*) FILTER (is_available) AS available_nights,
        avg(is_available::INT) AS availability_rate,
        avg(price) FILTER (is_available) AS avg_available_price
    FROM district_nights
    WHERE is_available IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, earlier.availability_rate AS previous_rate
FROM months AS later
LEFT JOIN months AS earlier
    ON earlier.district = later.district
    AND earlier.stay_month + INTERVAL 1 MONTH = later.stay_month
