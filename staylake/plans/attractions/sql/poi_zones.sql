-- Chains of three or more neighbouring places, with the prices within half a kilometre.
WITH RECURSIVE places AS (SELECT * FROM silver_pois WHERE latitude IS NOT NULL),
links AS (
    SELECT one.xid AS reached, other.xid AS onward
    FROM places AS one
    JOIN places AS other ON 2 * 6371 * asin(least(1, sqrt(
        sin(radians(other.latitude - one.latitude) / 2) ^ 2
        + cos(radians(one.latitude)) * cos(radians(other.latitude))
        * sin(radians(other.longitude - one.longitude) / 2) ^ 2
    ))) <= 0.15
),
reach AS (
    SELECT xid, xid AS reached FROM places
    UNION
    SELECT xid, onward FROM reach JOIN links USING (reached)
),
zoned AS (SELECT xid, min(reached) AS zone_id FROM reach GROUP BY xid HAVING count(*) >= 3),
zones AS (
    SELECT zone_id, count(*)::INT AS pois, list_unique(flatten(list(kinds)))::INT AS distinct_kinds
    FROM zoned
    JOIN places USING (xid)
    GROUP BY zone_id
),
next_door AS (
    SELECT DISTINCT zone_id, listing_id, price
    FROM zoned
    JOIN place_distances USING (xid)
    JOIN latest_listings USING (listing_id)
    WHERE km <= 0.5
)
SELECT zones.*, count(listing_id) AS listings, avg(price::DOUBLE) AS avg_price
FROM zones
LEFT JOIN next_door USING (zone_id)
GROUP BY ALL
