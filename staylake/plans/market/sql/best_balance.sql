-- Each district's ten best listings by the mean of four percent ranks.
WITH scored AS (
    SELECT
        *,
        rank() OVER (PARTITION BY district ORDER BY price DESC)
        + rank() OVER (PARTITION BY district ORDER BY availability_365)
        + rank() OVER (PARTITION BY district ORDER BY rating_score)
        + rank() OVER (PARTITION BY district ORDER BY reviews_per_month) - 4 AS points,
        count(*) OVER (PARTITION BY district) - 1 AS rivals
    FROM latest_listings
    WHERE rating_score IS NOT NULL AND reviews_per_month IS NOT NULL
        AND availability_365 BETWEEN 1 AND 365
)
SELECT
    district,
    (row_number() OVER (PARTITION BY district ORDER BY points DESC, listing_id))::INT AS position,
    listing_id, price, availability_365, rating_score, reviews_per_month,
    if(rivals = 0, 0, points / (4 * rivals)) AS balance_score
FROM scored
QUALIFY position <= 10
