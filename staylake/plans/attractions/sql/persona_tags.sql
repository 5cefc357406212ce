-- The places of each main kind within a kilometre, and the persona of the commonest.
SELECT
    listing_id,
    (count(*) FILTER ('museums' IN kinds))::INT AS museums,
    (count(*) FILTER ('nightlife' IN kinds))::INT AS nightlife,
    (count(*) FILTER ('architecture' IN kinds))::INT AS architecture,
    (count(*) FILTER ('parks' IN kinds))::INT AS parks,
    (count(*) FILTER ('food' IN kinds))::INT AS food,
    CASE greatest(museums, nightlife, architecture, parks, food)
        WHEN 0 THEN 'quiet retreat'
        WHEN museums THEN 'cultural explorer'
        WHEN nightlife THEN 'nightlife seeker'
        WHEN architecture THEN 'architecture lover'
        WHEN parks THEN 'quiet retreat'
        ELSE 'food lover'
    END AS persona
FROM latest_listings
LEFT JOIN (SELECT * FROM place_distances WHERE km <= 1) USING (listing_id)
GROUP BY listing_id
