-- Reviews per listing of each room and property type, relative to all listings.
WITH reviewed AS (
    SELECT *, coalesce(room_type, 'Unknown') AS room, (
        SELECT count(*) FROM silver_reviews AS review WHERE review.listing_id = listing.listing_id
    ) AS own_reviews
    FROM latest_listings AS listing
)
SELECT
    CASE grouping(room, property_category, property_subtype)
        WHEN 0 THEN 'subtype' WHEN 1 THEN 'category' WHEN 3 THEN 'room' ELSE 'total'
    END AS grain,
    coalesce(room, 'All') AS room_type,
    coalesce(property_category, 'All') AS property_category,
    coalesce(property_subtype, 'All') AS property_subtype,
    count(*) AS listings,
    sum(own_reviews)::BIGINT AS reviews,
    avg(reviews_per_month::DOUBLE) AS avg_reviews_per_month,
    avg(own_reviews) / (SELECT nullif(avg(own_reviews), 0) FROM reviewed) AS preference
FROM reviewed
GROUP BY ROLLUP (room, property_category, property_subtype)
HAVING count(*) > 0
