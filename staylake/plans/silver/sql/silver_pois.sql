-- Each place as its last mention describes it.
SELECT
    xid, poi_name, rate, kinds, latitude, longitude,
    count(DISTINCT response_id) OVER (PARTITION BY xid) AS responses
FROM place_mentions
QUALIFY row_number() OVER (
    PARTITION BY xid ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
