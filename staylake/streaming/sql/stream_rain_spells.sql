-- Runs of wet instants that are at most two hours apart.
WITH wet AS (
    SELECT site_id, observed_at, max(precipitation) AS amount,
        epoch_us(observed_at) - lag(epoch_us(observed_at))
            OVER (PARTITION BY site_id ORDER BY observed_at) > 7200e6 AS after_pause
    FROM weather_readings
    WHERE precipitation > 0
    GROUP BY site_id, observed_at
)
SELECT
    site_id, min(observed_at) AS spell_start, max(observed_at) AS spell_end,
    count(*)::INT AS wet_hours, max(amount) AS peak_precipitation
FROM (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY site_id ORDER BY observed_at) AS spell
    FROM wet
)
GROUP BY site_id, spell
