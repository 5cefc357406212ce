-- The neighbourhood whose outline holds each listing, by the even-odd rule.
WITH edges AS (
    SELECT
        neighbourhood, neighbourhood_group,
        unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM neighbourhoods
    WHERE len(boundary) >= 3 AND len(boundary) = len(list_filter(
        boundary, lambda corner: isfinite(corner.lon) AND isfinite(corner.lat)
    ))
),
enclosing AS (
    SELECT listing_id, edges.neighbourhood AS located_neighbourhood,
        neighbourhood_group AS located_district
    FROM latest_listings
    JOIN edges ON (a.lat > latitude) <> (b.lat > latitude)
        AND longitude < a.lon + (latitude - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
    GROUP BY listing_id, located_neighbourhood, located_district
    HAVING count(*) % 2 = 1
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY located_neighbourhood) = 1
)
SELECT
    listing_id, neighbourhood AS stated_neighbourhood, located_neighbourhood, located_district,
    CASE
        WHEN located_neighbourhood IS NULL THEN 'outside'
        WHEN neighbourhood IS NULL THEN 'unstated'
        WHEN neighbourhood = located_neighbourhood THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM latest_listings
LEFT JOIN enclosing USING (listing_id)
