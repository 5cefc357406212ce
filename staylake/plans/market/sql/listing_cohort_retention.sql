-- The share of each cohort that is listed at each later snapshot.
WITH members AS (
    SELECT listing_id, min(snapshot_date) AS cohort_date,
        arg_min(property_category, snapshot_date) AS property_category
    FROM silver_listings
    GROUP BY listing_id
)
SELECT
    cohort_date, members.property_category, step.snapshot_date,
    (row_number() OVER (
        PARTITION BY cohort_date, members.property_category ORDER BY step.snapshot_date
    ) - 1)::INT AS age,
    count(*) AS cohort_size,
    count(listing.listing_id) AS listed,
    listed / cohort_size AS retention
FROM members
JOIN snapshot_steps AS step ON step.snapshot_date >= cohort_date
LEFT JOIN silver_listings AS listing
    ON listing.listing_id = members.listing_id AND listing.snapshot_date = step.snapshot_date
GROUP BY cohort_date, members.property_category, step.snapshot_date
