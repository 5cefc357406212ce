-- Each night with its reviews, the listing version valid on it and the day's weather.
SELECT
    night.listing_id, stay_date, is_available, night.price AS night_price,
    coalesce(reviewed.reviews, 0) AS reviews,
    valid.version, valid.host_id, valid.property_type, valid.price AS listed_price,
    avg_temperature, precipitation_mm, main_condition
FROM silver_calendar AS night
LEFT JOIN listing_history AS valid ON valid.listing_id = night.listing_id
    AND valid_from <= stay_date AND stay_date < coalesce(valid_to, 'infinity'::DATE)
LEFT JOIN (
    SELECT listing_id, review_date, count(*) AS reviews FROM silver_reviews GROUP BY ALL
) AS reviewed ON reviewed.listing_id = night.listing_id AND review_date = stay_date
LEFT JOIN daily_weather ON weather_date = stay_date
