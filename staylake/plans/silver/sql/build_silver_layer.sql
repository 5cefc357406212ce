-- The rows that each silver table stores, and the raw rows that it sets aside.
WITH deliveries AS (
    SELECT DISTINCT *, try_cast(regexp_extract(source_file, '^\d{4}-\d\d-\d\d') AS DATE) AS dated
    FROM listing_reviews
),
calls AS (
    SELECT 'weather' AS table_name, http_status, readable FROM weather_bodies
    UNION ALL
    SELECT 'places', http_status, coalesce(
        len(list_filter(records, lambda entry: json_type(entry) = 'OBJECT')) = len(records), false
    ) FROM poi_bodies
),
outcomes AS (
    SELECT 'listings' AS table_name, 'stored' AS outcome FROM silver_listings
    UNION ALL SELECT 'listings', 'undated' FROM priced_listings WHERE snapshot_date IS NULL
        GROUP BY id, source_file, last_scraped
    UNION ALL SELECT 'listings', reason FROM (SELECT DISTINCT * FROM quarantine_listings)
        WHERE source_file IN (
            SELECT source_file FROM priced_listings WHERE snapshot_date IS NOT NULL
        )
    UNION ALL SELECT 'calendar', 'stored' FROM silver_calendar
    UNION ALL SELECT 'calendar', 'undated' FROM (
        SELECT DISTINCT * FROM typed_nights WHERE snapshot_date IS NULL
    )
    UNION ALL SELECT 'reviews', 'stored' FROM silver_reviews
    UNION ALL SELECT 'reviews', if(dated IS NULL, 'undated', 'incomplete') FROM deliveries
        WHERE dated IS NULL OR listing_id IS NULL OR review_date IS NULL
    UNION ALL SELECT 'places', 'stored' FROM silver_pois
    UNION ALL SELECT 'weather', 'stored' FROM silver_weather
    UNION ALL SELECT table_name, CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status <> 200 THEN 'http_error'
        ELSE 'unreadable'
    END FROM calls WHERE NOT readable
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
