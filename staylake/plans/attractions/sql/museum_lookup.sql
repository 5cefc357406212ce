-- The first ten museums of the inner city.
SELECT
    xid, (row_number() OVER (ORDER BY xid))::INT AS position, poi_name, latitude, longitude,
    position <= 5 AS shown, count(*) OVER () AS matches
FROM silver_pois
WHERE 'museums' IN kinds AND longitude BETWEEN 13.35 AND 13.45 AND latitude BETWEEN 52.48 AND 52.54
QUALIFY position <= 10
