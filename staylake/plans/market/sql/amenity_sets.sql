-- The set of amenities of each silver listing row.
WITH parsed AS (
    SELECT *, json_extract(try_cast(amenities AS JSON), '$[*]') AS entries FROM silver_listings
)
SELECT snapshot_date, listing_id, CASE
    WHEN len(list_filter(entries, lambda entry: json_type(entry) NOT IN ('VARCHAR', 'NULL'))) = 0
    THEN list_distinct(list_transform(
        entries, lambda entry: nullif(lower(trim(entry ->> '$', ' ')), '')
    ))
    ELSE []
END AS amenity_set
FROM parsed
