-- Prices by category and by the number of places within two kilometres.
SELECT
    CASE
        WHEN pois = 0 THEN '0' WHEN pois < 10 THEN '1-9' WHEN pois < 50 THEN '10-49'
        WHEN pois < 200 THEN '50-199' ELSE '200+'
    END AS density_band,
    property_category, count(*) AS listings, avg(pois) AS avg_pois,
    avg(price::DOUBLE) AS avg_price, median(price::DOUBLE) AS median_price
FROM listing_surroundings
GROUP BY ALL
