-- Chains of top-rated, walkable listings, by listing everyone each member reaches.
WITH RECURSIVE members AS (
    SELECT * FROM listing_surroundings
    WHERE walkable AND rating_score::DOUBLE >= 4.8 AND location_score::DOUBLE >= 4.8
),
links AS (
    SELECT one.listing_id AS reached, other.listing_id AS onward
    FROM members AS one
    JOIN members AS other ON 2 * 6371 * asin(sqrt(
        sin(radians(other.latitude - one.latitude) / 2) ^ 2
        + cos(radians(one.latitude)) * cos(radians(other.latitude))
        * sin(radians(other.longitude - one.longitude) / 2) ^ 2
    )) <= 0.2
),
reach AS (
    SELECT listing_id, listing_id AS reached FROM members
    UNION
    SELECT listing_id, onward FROM reach JOIN links USING (reached)
)
SELECT
    reach.listing_id, min(reached) AS cluster_id, count(*) AS cluster_size,
    avg(rating_score::DOUBLE) AS cluster_rating
FROM reach
JOIN members ON members.listing_id = reached
GROUP BY reach.listing_id
