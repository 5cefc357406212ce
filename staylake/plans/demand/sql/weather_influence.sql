-- Per district the correlation and slope of daily market measures on weather measures.
WITH market AS (
    SELECT
        district, stay_date,
        unnest(['price', 'occupancy']) AS market_measure,
        unnest([avg(price), avg((NOT is_available)::INT)]) AS y
    FROM district_nights
    GROUP BY district, stay_date
),
points AS (
    SELECT
        market.*,
        unnest(['temperature', 'precipitation']) AS weather_measure,
        unnest([avg_temperature, precipitation_mm]) AS x
    FROM market
    LEFT JOIN daily_weather ON weather_date = stay_date
)
SELECT
    district, market_measure, weather_measure,
    count(x + y)::INT AS days,
    CASE WHEN days >= 3 AND regr_sxx(y, x) > 1e-18 AND regr_syy(y, x) > 1e-18 THEN corr(y, x) END
        AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(y, x) END AS slope
FROM points
GROUP BY district, market_measure, weather_measure
