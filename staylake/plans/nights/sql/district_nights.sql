-- The silver calendar with each listing's district.
SELECT night.*, coalesce(district, 'Unknown') AS district
FROM silver_calendar AS night
LEFT JOIN latest_listings USING (listing_id)
