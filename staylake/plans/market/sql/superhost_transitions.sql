-- The hosts that move from one status to another between consecutive snapshots.
WITH statuses AS (
    SELECT host_id, snapshot_date, CASE
        WHEN count(is_superhost) = 0 THEN 'unknown'
        WHEN 2 * count(*) FILTER (is_superhost) > count(is_superhost) THEN 'superhost'
        ELSE 'regular'
    END AS status
    FROM silver_listings
    WHERE host_id IS NOT NULL
    GROUP BY host_id, snapshot_date
),
earlier AS (
    SELECT host_id, step.snapshot_date, status
    FROM statuses
    JOIN snapshot_steps AS step ON statuses.snapshot_date = step.previous_snapshot
)
SELECT
    snapshot_date,
    coalesce(earlier.status, 'absent') AS from_status,
    coalesce(statuses.status, 'absent') AS to_status,
    count(*) AS hosts
FROM earlier
FULL JOIN statuses USING (host_id, snapshot_date)
WHERE snapshot_date > (SELECT min(snapshot_date) FROM snapshot_steps)
GROUP BY ALL
