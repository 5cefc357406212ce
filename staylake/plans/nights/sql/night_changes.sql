-- Each observation of a night next to the nearest earlier one.
WITH observations AS (
    SELECT * FROM typed_nights
    WHERE snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, stay_date, snapshot_date ORDER BY source_file DESC
    ) = 1 AND is_available IS NOT NULL
)
SELECT later.*, earlier.is_available AS was_available, earlier.price AS asked
FROM observations AS later
ASOF JOIN observations AS earlier ON later.listing_id = earlier.listing_id
    AND later.stay_date = earlier.stay_date AND later.snapshot_date > earlier.snapshot_date
