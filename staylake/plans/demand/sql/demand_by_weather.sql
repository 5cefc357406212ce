-- Reviews per weather condition, against the mean day of the same month.
WITH daily AS (
    SELECT main_condition, count(review_id) AS demand,
        avg(count(review_id)) OVER (PARTITION BY date_trunc('month', weather_date)) AS expected
    FROM daily_weather
    LEFT JOIN silver_reviews ON review_date = weather_date
    WHERE weather_date >= (SELECT min(review_date) FROM silver_reviews)
        AND weather_date <= (SELECT max(review_date) FROM silver_reviews)
    GROUP BY weather_date, main_condition
)
SELECT
    main_condition, count(*)::INT AS days, sum(demand)::BIGINT AS reviews,
    sum(expected) AS expected_reviews, reviews / nullif(expected_reviews, 0) AS demand_ratio
FROM daily
GROUP BY main_condition
