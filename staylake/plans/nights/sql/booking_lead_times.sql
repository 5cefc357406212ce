-- The share of free nights that the next observation finds taken, by days left until the night.
SELECT
    coalesce(district, 'Unknown') AS district,
    (stay_date - night.snapshot_date)::INT AS lead_days,
    count(*) AS free_nights,
    count(*) FILTER (NOT is_available) AS booked_nights,
    avg((NOT is_available)::INT) AS booking_rate
FROM night_changes AS night
LEFT JOIN latest_listings USING (listing_id)
WHERE was_available
GROUP BY ALL
