-- Sets of amenities held by a quarter of top-rated listings, grown one amenity at a time.
WITH RECURSIVE top_rated AS (
    SELECT amenity_set, count(*) OVER () AS total
    FROM latest_listings
    JOIN amenity_sets USING (snapshot_date, listing_id)
    WHERE rating_score::DOUBLE >= 4.8
),
bundles AS (
    SELECT []::VARCHAR[] AS bundle, 0::BIGINT AS listings, 0::DOUBLE AS support
    UNION ALL
    SELECT list_append(bundle, amenity), count(*), count(*) / total
    FROM (
        SELECT bundle, total, unnest(amenity_set) AS amenity
        FROM bundles
        JOIN top_rated ON list_has_all(amenity_set, bundle)
    )
    WHERE amenity > coalesce(bundle[-1], '')
    GROUP BY bundle, amenity, total
    HAVING 4 * count(*) >= total
)
SELECT bundle, len(bundle)::INT AS bundle_size, listings, support
FROM bundles
WHERE len(bundle) >= 2
