-- Occupancy and takings per host and month.
SELECT
    host_id, date_trunc('month', stay_date)::DATE AS stay_month,
    count(DISTINCT listing_id) AS listings,
    count(*) AS nights,
    count(*) FILTER (NOT is_available) AS occupied_nights,
    occupied_nights / nights AS occupancy,
    coalesce(sum(price) FILTER (NOT is_available), 0) AS estimated_revenue,
    sum(estimated_revenue) OVER (PARTITION BY host_id ORDER BY stay_month) AS running_revenue
FROM silver_calendar
WHERE host_id IS NOT NULL AND is_available IS NOT NULL
GROUP BY host_id, stay_month
