-- One row per listing and night, from the newest snapshot.
SELECT * EXCLUDE (source_file) FROM typed_nights
WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, stay_date ORDER BY source_file DESC) = 1
