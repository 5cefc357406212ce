-- Log prices far from their peers' median, measured in median absolute deviations.
WITH centred AS (
    SELECT *, ln(price::DOUBLE) AS x,
        median(x) OVER (PARTITION BY snapshot_date, district, property_category) AS m
    FROM silver_listings
)
SELECT
    snapshot_date, listing_id, price,
    count(*) OVER same_group AS peers,
    exp(m) AS typical_price,
    0.6745 * (x - m) / nullif(median(abs(x - m)) OVER same_group, 0) AS robust_score,
    if(x > m, 'high', 'low') AS direction
FROM centred
WINDOW same_group AS (PARTITION BY snapshot_date, district, property_category)
QUALIFY peers >= 10 AND abs(robust_score) > 3.5
