-- The listings that no comparable one beats, by trying all pairs.
WITH candidates AS (
    SELECT listing_id, district, property_category, price, rating_score, availability_365
    FROM latest_listings
    WHERE rating_score IS NOT NULL AND availability_365 BETWEEN 1 AND 365
)
SELECT * FROM candidates AS own
WHERE NOT EXISTS (
    SELECT 1 FROM candidates AS rival
    WHERE rival.district = own.district AND rival.property_category = own.property_category
        AND rival.price <= own.price AND rival.rating_score >= own.rating_score
        AND rival.availability_365 >= own.availability_365
        AND (rival.price < own.price OR rival.rating_score > own.rating_score
            OR rival.availability_365 > own.availability_365)
)
