-- Supply, prices, availability and reviews per district.
SELECT
    district, count(*) AS listings, count(DISTINCT host_id) AS hosts,
    avg(price::DOUBLE) AS avg_price, median(price::DOUBLE) AS median_price,
    avg(rating_score::DOUBLE) AS avg_rating,
    coalesce(sum(known), 0)::BIGINT AS known_nights,
    sum(free) / nullif(known_nights, 0) AS availability_rate,
    coalesce(sum(written), 0)::BIGINT AS reviews
FROM latest_listings
LEFT JOIN (
    SELECT listing_id, count(is_available) AS known, count(*) FILTER (is_available) AS free
    FROM silver_calendar
    GROUP BY listing_id
) USING (listing_id)
LEFT JOIN (
    SELECT listing_id, count(*) AS written FROM silver_reviews GROUP BY listing_id
) USING (listing_id)
GROUP BY district
