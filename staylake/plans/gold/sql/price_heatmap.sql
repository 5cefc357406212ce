-- Prices and location scores per Web Mercator tile.
SELECT
    zoom,
    floor((longitude + 180) / 360 * 2 ^ zoom)::INT AS tile_x,
    floor((1 - ln(tan(radians(45 + latitude / 2))) / pi()) / 2 * 2 ^ zoom)::INT AS tile_y,
    count(*) AS listings, median(price::DOUBLE) AS median_price,
    avg(location_score::DOUBLE) AS avg_location_score
FROM (SELECT *, unnest([12, 14, 16]) AS zoom FROM latest_listings)
GROUP BY ALL
