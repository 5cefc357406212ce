-- The silver reviews with their month and their listing's district.
SELECT
    review.*,
    date_trunc('month', review_date)::DATE AS review_month,
    coalesce(district, 'Unknown') AS district
FROM silver_reviews AS review
LEFT JOIN latest_listings USING (listing_id)
