-- Each district's supply by the length of stay that it allows.
SELECT
    district,
    CASE
        WHEN (minimum_nights BETWEEN 1 AND maximum_nights) IS NOT TRUE THEN 'invalid'
        WHEN minimum_nights >= 28 THEN 'long_term'
        WHEN minimum_nights >= 4 THEN 'medium_term'
        WHEN maximum_nights < 7 THEN 'restricted'
        ELSE 'short_stay'
    END AS stay_class,
    count(*) AS listings,
    listings / sum(count(*)) OVER (PARTITION BY district) AS district_share,
    median(price::DOUBLE) AS median_price,
    avg(reviews_per_month::DOUBLE) AS avg_reviews_per_month
FROM latest_listings
GROUP BY district, stay_class
