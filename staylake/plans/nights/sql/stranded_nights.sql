-- Gaps of free nights between two taken ones, and those in which no allowed stay fits.
WITH bounded AS (
    SELECT
        *,
        max(stay_date) FILTER (NOT is_available)
            OVER (PARTITION BY listing_id ORDER BY stay_date) AS taken_before,
        min(stay_date) FILTER (NOT is_available)
            OVER (PARTITION BY listing_id ORDER BY stay_date DESC) AS taken_after
    FROM district_nights
),
gaps AS (
    SELECT
        district, min(stay_date) AS first_night, count(*) AS nights, sum(price) AS amount,
        bool_and(coalesce(minimum_nights, 1) > taken_after - stay_date) AS is_stranded
    FROM bounded
    WHERE is_available
    GROUP BY district, listing_id, taken_before, taken_after
    HAVING count(*) = taken_after - taken_before - 1
)
SELECT
    district,
    date_trunc('month', first_night)::DATE AS stay_month,
    count(*) AS gaps,
    count(*) FILTER (is_stranded) AS stranded_gaps,
    coalesce(sum(nights) FILTER (is_stranded), 0)::BIGINT AS stranded_nights,
    coalesce(sum(amount) FILTER (is_stranded), 0) AS stranded_value
FROM gaps
GROUP BY ALL
