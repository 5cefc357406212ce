-- Weekend and weekday prices of each listing, and its changes from one day to the next.
WITH priced AS (
    SELECT *, isodow(stay_date) IN (5, 6) AS weekend FROM silver_calendar WHERE price IS NOT NULL
)
SELECT
    night.listing_id,
    (count(*) FILTER (night.weekend))::INT AS weekend_nights,
    (count(*) FILTER (NOT night.weekend))::INT AS weekday_nights,
    median(night.price) FILTER (night.weekend) AS weekend_price,
    median(night.price) FILTER (NOT night.weekend) AS weekday_price,
    weekend_price / weekday_price AS premium,
    (count(*) FILTER (night.price <> eve.price))::INT AS price_changes
FROM priced AS night
LEFT JOIN priced AS eve ON eve.listing_id = night.listing_id AND eve.stay_date = night.stay_date - 1
GROUP BY night.listing_id
HAVING weekend_nights > 0 AND weekday_nights > 0
