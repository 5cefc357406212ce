-- The weather of each UTC day over all sites.
WITH readings AS (
    SELECT *, (observed_at AT TIME ZONE 'UTC')::DATE AS weather_date,
        count(*) OVER (PARTITION BY weather_date, weather_condition) AS frequency
    FROM silver_weather
)
SELECT
    weather_date, count(*) AS readings, count(DISTINCT site_id) AS sites,
    avg(temperature) AS avg_temperature,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    24 * avg(precipitation) AS precipitation_mm,
    first(
        weather_condition ORDER BY weather_condition = 'Unknown', frequency DESC, weather_condition
    ) AS main_condition
FROM readings
GROUP BY weather_date
