-- The failures of each quality rule in each listing file.
WITH files AS (
    SELECT
        source_file,
        count(*) AS total_rows,
        count(*) FILTER (price IS NULL) AS price_present,
        count(*) FILTER (price IS NOT NULL AND amount IS NULL) AS price_numeric,
        count(*) FILTER (amount <= 10) AS price_above_10,
        count(*) FILTER (
            neighbourhood_group_cleansed IS NULL AND (latitude IS NULL OR longitude IS NULL)
        ) AS location_present,
        count(*) FILTER (latitude + longitude IS NOT NULL AND NOT inside) AS inside_city,
        count(*) FILTER (
            least(*COLUMNS('^review_scores_')) < 0 OR greatest(*COLUMNS('^review_scores_')) > 5
        ) AS scores_in_range,
        count(*) FILTER (minimum_nights > maximum_nights) AS nights_ordered,
        count(*) FILTER (host_id IS NULL) AS host_present,
        count(*) - count(DISTINCT id) AS id_unique
    FROM priced_listings
    GROUP BY source_file
)
SELECT source_file, rule, total_rows, failed_rows, failed_rows = 0 AS passed
FROM (
    UNPIVOT files ON COLUMNS(* EXCLUDE (source_file, total_rows)) INTO NAME rule VALUE failed_rows
)
