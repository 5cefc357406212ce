-- The first record of each call about the day before.
SELECT
    response_id, site_id, request_date,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
        WHEN NOT readable THEN 'unreadable'
        WHEN len(records) = 0 THEN 'no_data'
        ELSE 'ok'
    END AS outcome,
    try_cast((records[1] -> 'temperature')::VARCHAR AS DOUBLE) AS temperature,
    CASE WHEN outcome = 'ok'
        THEN coalesce(try_cast(temperature::VARCHAR AS DECIMAL(38, 1))::VARCHAR, 'N/A')
    END AS temperature_text,
    CASE WHEN outcome = 'ok' THEN coalesce(records[1] ->> 'condition', 'Unknown') END
        AS weather_condition
FROM weather_bodies
WHERE request_date + 1 = (fetched_at AT TIME ZONE 'UTC')::DATE
