-- Every record with a readable timestamp in every good response.
SELECT
    site_id,
    try_cast(regexp_replace(regexp_extract(
        record ->> 'timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$'
    ), '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ) AS observed_at,
    try_cast((record -> 'temperature')::VARCHAR AS DOUBLE) AS temperature,
    try_cast((record -> 'precipitation')::VARCHAR AS DOUBLE) AS precipitation,
    coalesce(record ->> 'condition', 'Unknown') AS weather_condition,
    response_id, fetched_at, position
FROM (
    SELECT
        site_id, response_id, fetched_at,
        generate_subscripts(records, 1)::INT AS position, unnest(records) AS record
    FROM weather_bodies
)
WHERE observed_at IS NOT NULL
