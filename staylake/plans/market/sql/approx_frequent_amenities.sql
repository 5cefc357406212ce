-- The amenities that at least two percent of a snapshot's listings have.
SELECT snapshot_date, amenity, listings, count(*) AS estimated_listings
FROM (
    SELECT snapshot_date, unnest(amenity_set) AS amenity,
        count(*) OVER (PARTITION BY snapshot_date) AS listings
    FROM amenity_sets
)
GROUP BY snapshot_date, amenity, listings
HAVING 50 * count(*) >= listings
