-- Runs of consecutive unavailable nights.
WITH taken AS (
    SELECT *, lag(stay_date) OVER (PARTITION BY listing_id ORDER BY stay_date)
        IS DISTINCT FROM stay_date - 1 AS opens_spell
    FROM silver_calendar
    WHERE NOT is_available
),
numbered AS (
    SELECT *, sum(opens_spell::INT) OVER (PARTITION BY listing_id ORDER BY stay_date) AS spell
    FROM taken
)
SELECT
    listing_id, min(stay_date) AS first_night, max(stay_date) AS last_night,
    count(*)::INT AS nights, sum(price) AS spell_value, count(*) > 30 AS is_long_block
FROM numbered
GROUP BY listing_id, spell
