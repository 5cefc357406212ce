-- The newest version of each review, if it is complete.
WITH deliveries AS (
    SELECT *, try_cast(regexp_extract(source_file, '^\d{4}-\d\d-\d\d') AS DATE) AS snapshot_date
    FROM listing_reviews
)
SELECT
    review_id, listing_id, review_date, reviewer_id, review_text,
    min(snapshot_date) OVER (PARTITION BY review_id) AS first_snapshot,
    max(snapshot_date) OVER (PARTITION BY review_id) AS last_snapshot
FROM deliveries
WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY source_file DESC) = 1
    AND listing_id IS NOT NULL AND review_date IS NOT NULL
