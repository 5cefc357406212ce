-- Each host's portfolio per snapshot, compared with the host's previous one.
SELECT
    host_id, snapshot_date,
    count(*) AS listings,
    count(*) FILTER (property_category = 'Entire Property') AS entire_listings,
    avg(price::DOUBLE) AS avg_price,
    lag(snapshot_date) OVER in_order AS previous_date,
    CASE WHEN previous_date IS NOT NULL THEN listings - len(
        list_intersect(list(listing_id), lag(list(listing_id)) OVER in_order)
    ) END AS gained,
    lag(listings) OVER in_order - (listings - gained) AS lost,
    listings - lag(listings) OVER in_order AS listings_change
FROM silver_listings
WHERE host_id IS NOT NULL
GROUP BY host_id, snapshot_date
WINDOW in_order AS (PARTITION BY host_id ORDER BY snapshot_date)
