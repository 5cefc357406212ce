-- Every place with an id in every good response.
WITH entries AS (
    SELECT
        response_id, fetched_at,
        generate_subscripts(records, 1)::INT AS position, unnest(records) AS place
    FROM poi_bodies
    WHERE len(list_filter(records, lambda entry: json_type(entry) = 'OBJECT')) = len(records)
),
points AS (
    SELECT
        *,
        try_cast((place -> '$.point.lat')::VARCHAR AS DOUBLE) AS lat,
        try_cast((place -> '$.point.lon')::VARCHAR AS DOUBLE) AS lon,
        abs(lat) <= 90 AND abs(lon) <= 180 AS on_globe
    FROM entries
)
SELECT
    response_id, fetched_at, position,
    place ->> 'xid' AS xid,
    coalesce(place ->> 'name', 'Unnamed') AS poi_name,
    CASE WHEN json_type(place, 'rate') LIKE '%BIGINT'
        THEN try_cast(place ->> 'rate' AS INT) END AS rate,
    list_sort(list_distinct(list_transform(
        string_split(coalesce(place ->> 'kinds', ''), ','),
        lambda kind: nullif(lower(trim(kind, ' ')), '')
    ))) AS kinds,
    CASE WHEN on_globe THEN lat END AS latitude,
    CASE WHEN on_globe THEN lon END AS longitude
FROM points
WHERE xid IS NOT NULL
