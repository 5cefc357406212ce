-- The size of the clean table when it is spread over six files.
SELECT
    count(*) AS total_records,
    count(DISTINCT listing_id) AS listings,
    coalesce(sum(price::DOUBLE), 0) AS price_total,
    count(*) // 6 AS records_per_partition,
    least(count(*), 6)::INT AS data_files
FROM clean_listings
