-- The nights that change availability from one observation to the next.
SELECT
    listing_id, snapshot_date,
    count(*)::INT AS nights_compared,
    (count(*) FILTER (was_available > is_available))::INT AS booked_nights,
    (count(*) FILTER (was_available < is_available))::INT AS released_nights,
    coalesce(sum(asked) FILTER (was_available > is_available), 0) AS booked_value
FROM night_changes
GROUP BY ALL
