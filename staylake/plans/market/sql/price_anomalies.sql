-- Prices more than three standard deviations from the mean of their subtype and snapshot.
SELECT
    snapshot_date, listing_id, property_subtype, price,
    avg(price::DOUBLE) OVER peers AS group_mean,
    stddev_samp(price::DOUBLE) OVER peers AS group_stddev,
    (price - group_mean) / nullif(group_stddev, 0) AS z_score
FROM silver_listings
WINDOW peers AS (PARTITION BY snapshot_date, property_subtype)
QUALIFY abs(z_score) > 3
