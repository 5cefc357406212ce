-- Each listing's price next to that of the five nearest of its category, by trying all pairs.
WITH nearest AS (
    SELECT own.listing_id, other.listing_id AS other_id, other.price AS other_price,
        2 * 6371 * asin(sqrt(
            sin(radians(other.latitude - own.latitude) / 2) ^ 2
            + cos(radians(own.latitude)) * cos(radians(other.latitude))
            * sin(radians(other.longitude - own.longitude) / 2) ^ 2
        )) AS km,
        row_number() OVER (PARTITION BY own.listing_id ORDER BY round(km * 1e6), other_id) AS place
    FROM latest_listings AS own
    JOIN latest_listings AS other USING (property_category)
    WHERE other.listing_id <> own.listing_id AND km <= 1
    QUALIFY place <= 5
)
SELECT
    listing_id, price,
    coalesce(list(other_id ORDER BY place) FILTER (other_id IS NOT NULL), []) AS comparable_ids,
    avg(other_price::DOUBLE) AS comparable_price,
    price / comparable_price AS price_ratio
FROM latest_listings
LEFT JOIN nearest USING (listing_id)
GROUP BY listing_id, price
