-- The five best-rated listings on offer per persona and district.
SELECT
    persona, district,
    (row_number() OVER (
        PARTITION BY persona, district
        ORDER BY rating_score DESC, number_of_reviews DESC NULLS LAST, price, listing_id
    ))::INT AS position,
    listing_id, rating_score, number_of_reviews, price
FROM silver_listings
JOIN persona_tags USING (listing_id)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM silver_listings)
    AND rating_score IS NOT NULL AND availability_365 > 0
QUALIFY position <= 5
