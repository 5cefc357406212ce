-- Service calls and their records by month and outcome.
WITH calls AS (
    SELECT 'poi' AS service, fetched_at, http_status, records FROM poi_bodies
    UNION ALL
    SELECT 'weather', fetched_at, http_status, records FROM weather_bodies
)
SELECT
    service,
    date_trunc('month', fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_month,
    CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN calls.records IS NULL THEN 'unreadable'
        WHEN len(calls.records) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    count(*) AS responses,
    coalesce(sum(len(calls.records)), 0)::BIGINT AS records
FROM calls
GROUP BY ALL
