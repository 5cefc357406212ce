-- Each district's share of the month's reviews, against its share a year before.
WITH months AS (
    SELECT district, review_month, count(*) AS reviews,
        sum(count(*)) OVER (PARTITION BY review_month) AS city
    FROM district_reviews
    GROUP BY district, review_month
)
SELECT
    later.district, later.review_month, later.reviews,
    coalesce(earlier.reviews, 0) AS year_ago_reviews,
    later.reviews / later.city AS city_share,
    city_share / (earlier.reviews / earlier.city) AS share_ratio,
    CASE
        WHEN 4 * later.reviews * earlier.city > 5 * earlier.reviews * later.city THEN 'up'
        WHEN 5 * later.reviews * earlier.city < 4 * earlier.reviews * later.city THEN 'down'
        WHEN share_ratio IS NOT NULL THEN 'steady'
    END AS shift
FROM months AS later
LEFT JOIN months AS earlier ON earlier.district = later.district
    AND earlier.review_month + INTERVAL 1 YEAR = later.review_month
