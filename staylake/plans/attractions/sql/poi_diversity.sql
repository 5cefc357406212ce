-- The variety of the places within two kilometres of each listing.
WITH shares AS (
    SELECT listing_id, kind, count(*) / sum(count(*)) OVER (PARTITION BY listing_id) AS p
    FROM (SELECT listing_id, unnest(kinds) AS kind FROM place_distances WHERE km <= 2)
    GROUP BY listing_id, kind
)
SELECT
    listing_id, price, pois::INT AS pois,
    count(kind)::INT AS distinct_kinds,
    if(count(kind) < 2, 0, -sum(p * ln(p))) AS kind_entropy,
    count(*) FILTER (kind IN ('museums', 'nightlife', 'architecture')) = 3 AS is_mixed_zone
FROM listing_surroundings
LEFT JOIN shares USING (listing_id)
GROUP BY ALL
