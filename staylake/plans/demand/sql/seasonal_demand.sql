-- Reviews for every month, relative to the month before, the mean and the centred year.
WITH months AS (
    SELECT unnest(generate_series(min(review_month), max(review_month), INTERVAL 1 MONTH))::DATE
        AS review_month
    FROM district_reviews
)
SELECT
    review_month,
    count(review_id) AS reviews,
    count(DISTINCT listing_id) AS listings,
    reviews - lag(reviews) OVER (ORDER BY review_month) AS monthly_change,
    reviews / avg(reviews) OVER () AS ratio_to_mean,
    CASE WHEN count(*) OVER thirteen = 13
        THEN 24 * reviews / nullif(sum(reviews) OVER thirteen + sum(reviews) OVER eleven, 0)
    END AS seasonal_index
FROM months
LEFT JOIN district_reviews USING (review_month)
GROUP BY review_month
WINDOW
    thirteen AS (ORDER BY review_month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING),
    eleven AS (ORDER BY review_month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
