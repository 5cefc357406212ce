-- Neighbourhoods ranked by the scores of their listings near a top-rated place.
SELECT
    neighbourhood,
    count(*) AS listings,
    count(*) FILTER (walkable) AS walkable_listings,
    count(location_score + rating_score) FILTER (walkable) AS scored_listings,
    avg((location_score::DOUBLE + rating_score) / 2) FILTER (walkable) AS area_score,
    (rank() OVER (ORDER BY round(area_score, 5) DESC))::INT AS area_rank
FROM listing_surroundings
WHERE neighbourhood IS NOT NULL
GROUP BY neighbourhood
HAVING scored_listings > 0
