-- Each listing's last reading in each snapshot, if it passes cleaning.
WITH chosen AS (
    SELECT DISTINCT ON (snapshot_date, id) id, last_scraped, source_file
    FROM priced_listings
    WHERE snapshot_date IS NOT NULL
    ORDER BY last_scraped DESC, source_file DESC
),
readings AS (
    SELECT DISTINCT ON (listing_id, raw.snapshot_date)
        *,
        try_cast(regexp_extract(raw.host_response_rate, '^(\d+)%$', 1) AS INT) AS response,
        try_cast(regexp_extract(raw.host_acceptance_rate, '^(\d+)%$', 1) AS INT) AS acceptance
    FROM passing_listings
    SEMI JOIN chosen ON chosen.id = listing_id
        AND chosen.last_scraped = raw.last_scraped AND chosen.source_file = raw.source_file
)
SELECT
    raw.snapshot_date,
    * EXCLUDE (raw, response, acceptance) REPLACE (
        CASE WHEN isfinite(reviews_per_month) THEN reviews_per_month END AS reviews_per_month
    ),
    coalesce(neighbourhood_group_cleansed, 'Unknown') AS district,
    raw.neighbourhood, raw.room_type, raw.availability_365,
    CASE raw.host_is_superhost WHEN 't' THEN true WHEN 'f' THEN false END AS is_superhost,
    CASE WHEN response <= 100 THEN response END AS response_rate,
    CASE WHEN acceptance <= 100 THEN acceptance END AS acceptance_rate
FROM readings
