-- Each listing's latest row with the places within two kilometres and its access to top ones.
SELECT
    *,
    (SELECT count(*) FROM place_distances AS near
        WHERE near.listing_id = listing.listing_id AND km <= 2) AS pois,
    listing_id IN (SELECT listing_id FROM place_distances WHERE km <= 1 AND rate >= 3) AS walkable
FROM latest_listings AS listing
