-- Attraction responses with the entries of their JSON array, null if there is none.
SELECT *, CASE WHEN http_status = 200 AND json_type(try_cast(payload AS JSON)) = 'ARRAY'
    THEN json_extract(payload, '$[*]') END AS records
FROM poi_responses
