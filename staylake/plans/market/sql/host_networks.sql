-- The networks of hosts that shared listings connect, by listing everyone each host reaches.
WITH RECURSIVE holdings AS (SELECT DISTINCT id, host_id FROM listings WHERE host_id IS NOT NULL),
links AS (
    SELECT DISTINCT one.host_id AS reached, other.host_id AS onward
    FROM holdings AS one
    JOIN holdings AS other USING (id)
),
reach AS (
    SELECT host_id, host_id AS reached FROM holdings
    UNION
    SELECT host_id, onward FROM reach JOIN links USING (reached)
),
members AS (SELECT host_id, min(reached) AS network_id FROM reach GROUP BY host_id)
SELECT * FROM members
JOIN (
    SELECT network_id, count(DISTINCT host_id) AS network_hosts,
        count(DISTINCT id) AS network_listings
    FROM holdings
    JOIN members USING (host_id)
    GROUP BY network_id
) USING (network_id)
