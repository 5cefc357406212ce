-- The nights that each entire home was let per year, and the hosts with homes above 90.
WITH evidence AS (
    SELECT listing_id, stay_date AS day, 0 AS nights, 0 AS reviews FROM silver_calendar
    UNION ALL
    SELECT listing_id, first_night + unnest(range(nights))::INT, 1, 0
    FROM unavailable_spells
    WHERE NOT is_long_block
    UNION ALL
    SELECT listing_id, review_date, 0, 1 FROM silver_reviews
),
years AS (
    SELECT listing_id, year(day)::INT AS let_year, sum(nights) AS nights, sum(reviews) AS reviews
    FROM evidence
    GROUP BY ALL
),
homes AS (
    SELECT
        listing_id, let_year, host_id,
        nights::INT AS calendar_nights,
        (reviews * 2 * greatest(3, coalesce(minimum_nights, 3)))::BIGINT AS review_nights,
        least(
            greatest(calendar_nights, review_nights), dayofyear(make_date(let_year, 12, 31))
        )::INT AS estimated_nights,
        estimated_nights > 90 AS over_cap
    FROM years
    JOIN latest_listings USING (listing_id)
    WHERE property_category = 'Entire Property'
)
SELECT
    *,
    CASE WHEN host_id IS NOT NULL
        THEN (sum(over_cap::INT) OVER (PARTITION BY host_id, let_year))::BIGINT
    END AS host_homes_over_cap,
    host_homes_over_cap > 0 AS host_flagged
FROM homes
