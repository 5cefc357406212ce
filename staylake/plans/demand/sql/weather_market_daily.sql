-- Each night's prices, occupancy and reviews with that day's weather.
SELECT
    stay_date, count(*) AS listings, avg(price) AS avg_price,
    avg((NOT is_available)::INT) AS occupancy,
    (SELECT count(*) FROM silver_reviews WHERE review_date = stay_date) AS reviews,
    avg_temperature, precipitation_mm, main_condition
FROM silver_calendar
LEFT JOIN daily_weather ON weather_date = stay_date
GROUP BY stay_date, avg_temperature, precipitation_mm, main_condition
