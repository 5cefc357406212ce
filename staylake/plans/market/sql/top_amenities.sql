-- How much more often each amenity appears in top-rated listings than in rated ones.
WITH rated AS (
    SELECT
        rating_score::DOUBLE AS rating, amenity_set,
        count(*) OVER () AS all_rated,
        count(*) FILTER (rating_score::DOUBLE >= 4.8) OVER () AS all_top
    FROM latest_listings
    JOIN amenity_sets USING (snapshot_date, listing_id)
    WHERE rating_score IS NOT NULL
)
SELECT
    amenity,
    count(*) AS listings,
    count(*) FILTER (rating >= 4.8) AS top_listings,
    avg(rating) AS avg_rating,
    top_listings / nullif(all_top, 0) AS top_share,
    top_share / (listings / all_rated) AS lift
FROM (SELECT *, unnest(amenity_set) AS amenity FROM rated)
GROUP BY amenity, all_rated, all_top
HAVING count(*) >= 5
