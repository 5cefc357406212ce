-- Raw listing rows with their snapshot date, readable price and whether they pass cleaning.
SELECT
    *,
    CASE WHEN regexp_matches(source_file, '^\d{4}-\d\d-\d\d')
        THEN try_cast(source_file[:10] AS DATE) END AS snapshot_date,
    nullif(try_cast(regexp_extract(
        trim(regexp_replace(price, '[$,]', '', 'g'), ' '), '^-?\d+(\.\d+)?$'
    ) AS FLOAT), 'inf'::FLOAT) AS amount,
    latitude BETWEEN 52.3 AND 52.7 AND longitude BETWEEN 13.0 AND 13.8 AS inside,
    coalesce(amount > 10 AND inside, false) AS passes
FROM listings
