-- The rows that pass cleaning: the 24 clean columns, and the whole raw row as a struct.
SELECT
    raw,
    id AS listing_id, host_id, latitude, longitude, neighbourhood_group_cleansed,
    CASE WHEN COLUMNS('^review_scores_(.*)')::FLOAT BETWEEN 0 AND 5
        THEN COLUMNS('^review_scores_(.*)')::FLOAT END AS '\1_score',
    reviews_per_month::FLOAT AS reviews_per_month,
    number_of_reviews, amount AS price, minimum_nights, maximum_nights,
    raw.property_type, amenities, accommodates, beds,
    property_category, accommodation_type, property_subtype
FROM priced_listings AS raw
JOIN categorize_properties AS labels ON raw.property_type IS NOT DISTINCT FROM labels.property_type
WHERE passes
