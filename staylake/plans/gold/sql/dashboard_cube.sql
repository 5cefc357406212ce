-- Supply, prices and ratings per snapshot for every setting of the two filters.
SELECT
    snapshot_date,
    ['district_category', 'district', 'category', 'city'][grouping(district, property_category) + 1]
        AS grain,
    coalesce(district, 'All') AS district,
    coalesce(property_category, 'All') AS property_category,
    count(*) AS listings, count(DISTINCT host_id) AS hosts,
    avg(price::DOUBLE) AS avg_price, median(price::DOUBLE) AS median_price,
    avg(rating_score::DOUBLE) AS avg_rating, avg(is_superhost::INT) AS superhost_share
FROM silver_listings
GROUP BY snapshot_date, CUBE (district, property_category)
