-- Every raw calendar row, dated and typed.
SELECT
    listing_id, stay_date,
    CASE WHEN regexp_matches(source_file, '^\d{4}-\d\d-\d\d')
        THEN try_cast(source_file[:10] AS DATE) END AS snapshot_date,
    host_id,
    CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS is_available,
    CASE WHEN amount > 10 THEN amount END AS price,
    minimum_nights, maximum_nights, source_file
FROM (
    SELECT *, try_cast(regexp_extract(
        trim(regexp_replace(price, '[$,]', '', 'g'), ' '), '^\d+(\.\d+)?$'
    ) AS DOUBLE) AS amount
    FROM listing_calendar
)
