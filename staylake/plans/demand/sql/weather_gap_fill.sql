-- Known temperatures, and the full hours interpolated across gaps of up to six hours.
WITH known AS (
    SELECT
        site_id, observed_at, temperature,
        epoch(observed_at) AS start,
        lead(epoch(observed_at)) OVER in_order AS stop,
        lead(temperature) OVER in_order - temperature AS rise
    FROM silver_weather
    WHERE temperature IS NOT NULL
    WINDOW in_order AS (PARTITION BY site_id ORDER BY observed_at)
)
SELECT site_id, observed_at, temperature, false AS is_filled FROM known
UNION ALL
SELECT site_id, to_timestamp(instant),
    round(temperature + rise * (instant - start) / (stop - start), 6), true
FROM (SELECT *, (floor(start / 3600) + unnest(range(1, 7))) * 3600 AS instant FROM known)
WHERE instant < stop AND stop - start <= 6 * 3600
