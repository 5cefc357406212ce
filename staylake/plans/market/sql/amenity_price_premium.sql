-- The prices of listings with and without each amenity, compared among similar listings.
WITH priced AS (
    SELECT
        (district, property_category, coalesce(accommodates, 0)) AS peers,
        amenity_set,
        ln(price::DOUBLE) AS log_price
    FROM latest_listings
    JOIN amenity_sets USING (snapshot_date, listing_id)
),
comparisons AS (
    SELECT
        amenity,
        count(*) FILTER (has_it) AS n_with,
        n_with * count(*) FILTER (NOT has_it) / count(*) AS weight,
        avg(log_price) FILTER (has_it) - avg(log_price) FILTER (NOT has_it) AS difference
    FROM (
        SELECT peers, amenity, log_price, list_contains(amenity_set, amenity) AS has_it
        FROM priced
        JOIN (SELECT DISTINCT peers, unnest(amenity_set) AS amenity FROM priced) USING (peers)
    )
    GROUP BY peers, amenity
)
SELECT
    amenity,
    sum(n_with)::BIGINT AS listings,
    exp(sum(weight * difference) / nullif(sum(weight), 0)) AS premium
FROM comparisons
GROUP BY amenity
