-- The versions of each listing's host, price, minimum stay and type.
WITH starts AS (
    SELECT *, (host_id, price, minimum_nights, property_type) AS state
    FROM silver_listings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY snapshot_date)
)
SELECT
    listing_id,
    (row_number() OVER in_order)::INT AS version,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current,
    host_id, price, minimum_nights, property_type
FROM starts
WINDOW in_order AS (PARTITION BY listing_id ORDER BY snapshot_date)
