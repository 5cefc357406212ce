-- The rows of each file that survive each cleaning stage.
WITH files AS (
    SELECT source_file, [
        count(*),
        count(*) FILTER (critical),
        count(*) FILTER (critical AND amount > 10),
        count(*) FILTER (passes)
    ] AS kept
    FROM (
        SELECT *, price IS NOT NULL AND (
            latitude IS NOT NULL AND longitude IS NOT NULL
            OR neighbourhood_group_cleansed IS NOT NULL
        ) AS critical
        FROM priced_listings
    )
    GROUP BY source_file
)
SELECT
    source_file, stage_number,
    ['loaded', 'critical_fields', 'priced', 'inside_city'][stage_number] AS stage,
    kept[stage_number] AS rows_kept,
    kept[greatest(stage_number - 1, 1)] - rows_kept AS rows_dropped
FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage_number FROM files)
