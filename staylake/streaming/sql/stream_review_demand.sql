-- Distinct reviews per district and week.
SELECT
    coalesce(district, 'Unknown') AS district,
    date_trunc('week', review_date)::DATE AS week_start,
    count(*) AS reviews
FROM (SELECT DISTINCT review_id, listing_id, review_date FROM listing_reviews)
LEFT JOIN latest_listings USING (listing_id)
WHERE listing_id IS NOT NULL AND review_date IS NOT NULL
GROUP BY ALL
