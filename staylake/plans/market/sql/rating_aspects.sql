-- How each aspect's score goes with the overall rating, by category and overall.
WITH scores AS (
    SELECT
        property_category, rating_score::DOUBLE AS rating,
        unnest(['accuracy', 'cleanliness', 'checkin', 'communication', 'location', 'value'])
            AS aspect,
        unnest([
            accuracy_score, cleanliness_score, checkin_score,
            communication_score, location_score, value_score
        ])::DOUBLE AS score
    FROM latest_listings
),
figures AS (
    SELECT
        property_category, aspect, count(*) AS listings, avg(score) AS avg_score,
        corr(rating, score) AS correlation, regr_slope(rating, score) AS slope,
        count(*) >= 3 AND min(score) < max(score) AND min(rating) < max(rating) AS is_defined
    FROM scores
    WHERE rating IS NOT NULL AND score IS NOT NULL
    GROUP BY GROUPING SETS ((property_category, aspect), (aspect))
)
SELECT
    coalesce(property_category, 'All') AS property_category, aspect, listings, avg_score,
    CASE WHEN is_defined THEN correlation END AS correlation,
    CASE WHEN is_defined THEN slope END AS slope
FROM figures
