-- How much of each district's supply the larger hosts hold.
WITH holdings AS (
    SELECT
        snapshot_date, district, host_id, count(*) AS held,
        sum(count(*)) OVER (PARTITION BY snapshot_date, host_id) AS citywide,
        held / sum(count(*)) OVER (PARTITION BY snapshot_date, district) AS host_share
    FROM silver_listings
    WHERE host_id IS NOT NULL
    GROUP BY snapshot_date, district, host_id
)
SELECT
    snapshot_date, district,
    sum(held)::BIGINT AS listings,
    count(*) AS hosts,
    sum(if(citywide >= 2, held, 0)) / sum(held) AS multi_listing_share,
    first(host_id ORDER BY held DESC, host_id) AS top_host_id,
    max(host_share) AS top_host_share,
    sum(host_share ^ 2) AS concentration
FROM holdings
GROUP BY ALL
