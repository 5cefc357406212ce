-- The rows that cleaning drops, with the first reason that applies.
SELECT
    id, source_file, last_scraped, price, neighbourhood_group_cleansed,
    CASE
        WHEN price IS NULL THEN 'missing_price'
        WHEN neighbourhood_group_cleansed IS NULL AND (latitude IS NULL OR longitude IS NULL)
            THEN 'missing_location'
        WHEN amount IS NULL THEN 'bad_price'
        WHEN amount <= 10 THEN 'low_price'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates'
        ELSE 'outside_city'
    END AS reason
FROM priced_listings
WHERE NOT passes
