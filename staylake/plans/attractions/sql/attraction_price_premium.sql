-- Prices per guest next to each place and in the ring around it.
WITH offers AS (
    SELECT xid, km <= 0.5 AS near, price::DOUBLE / accommodates AS per_guest
    FROM place_distances
    JOIN latest_listings USING (listing_id)
    WHERE km <= 2 AND accommodates > 0
)
SELECT
    xid, poi_name,
    count(*) FILTER (near) AS near_listings,
    count(*) FILTER (NOT near) AS ring_listings,
    avg(per_guest) FILTER (near) AS near_price,
    avg(per_guest) FILTER (NOT near) AS ring_price,
    near_price / ring_price AS premium
FROM silver_pois
LEFT JOIN offers USING (xid)
WHERE latitude IS NOT NULL
GROUP BY xid, poi_name
