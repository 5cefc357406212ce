-- The listings bookable for three nights from each date, by district.
WITH stays AS (
    SELECT arrival.listing_id, arrival.stay_date AS check_in, district,
        round(sum(night.price), 2) AS total
    FROM district_nights AS arrival
    JOIN silver_calendar AS night ON night.listing_id = arrival.listing_id
        AND night.stay_date BETWEEN arrival.stay_date AND arrival.stay_date + 2
    WHERE coalesce(arrival.minimum_nights, 3) <= 3 AND coalesce(arrival.maximum_nights, 3) >= 3
        AND night.is_available
    GROUP BY ALL
    HAVING count(night.price) = 3
)
SELECT
    check_in, district,
    count(*) AS bookable_listings, avg(total) AS avg_total, min(total) AS cheapest_total,
    first(listing_id ORDER BY total, listing_id) AS cheapest_listing_id
FROM stays
GROUP BY ALL
