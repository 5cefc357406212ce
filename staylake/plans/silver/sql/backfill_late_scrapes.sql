-- How each snapshot changes when its late readings are taken into account.
WITH readings AS (
    SELECT *, epoch(last_scraped) - epoch(snapshot_date) >= 72 * 3600 AS late
    FROM priced_listings
    WHERE snapshot_date IS NOT NULL
),
fates AS (
    SELECT
        snapshot_date,
        coalesce(arg_max(passes, (last_scraped, source_file)) FILTER (NOT late), false) AS was,
        arg_max(passes, (last_scraped, source_file)) AS stays,
        bool_or(late) AS has_late_reading
    FROM readings
    GROUP BY snapshot_date, id
)
SELECT
    snapshot_date,
    count(*) FILTER (was) AS rows_before,
    count(*) FILTER (stays AND NOT was) AS inserted,
    count(*) FILTER (was AND stays AND has_late_reading) AS replaced,
    count(*) FILTER (was AND NOT stays) AS deleted,
    count(*) FILTER (stays) AS rows_after
FROM fates
GROUP BY snapshot_date
