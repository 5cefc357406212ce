-- Weather responses with whether they hold a JSON object, and the entries of its weather array.
SELECT
    *,
    coalesce(http_status = 200 AND json_type(try_cast(payload AS JSON)) = 'OBJECT', false)
        AS readable,
    CASE WHEN readable THEN json_extract(payload, '$.weather[*]') END AS records
FROM weather_responses
