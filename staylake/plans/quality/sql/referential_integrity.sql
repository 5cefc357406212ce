-- The child rows of each relation whose key is null or has no parent.
WITH children AS (
    SELECT 'calendar_listing' AS relation, listing_id::VARCHAR AS child_key,
        listing_id IN (SELECT id FROM listings) AS found
    FROM listing_calendar
    UNION ALL
    SELECT 'review_listing', listing_id, listing_id IN (SELECT id FROM listings)
    FROM listing_reviews
    UNION ALL
    SELECT 'listing_calendar', id, id IN (SELECT listing_id FROM listing_calendar)
    FROM listings
    UNION ALL
    SELECT 'listing_neighbourhood', neighbourhood,
        neighbourhood IN (SELECT neighbourhood FROM neighbourhoods)
    FROM listings
)
SELECT
    relation,
    count(children.relation) AS child_rows,
    count(children.relation) - count(child_key) AS null_rows,
    count(child_key) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT child_key) FILTER (NOT found) AS orphan_keys
FROM (
    VALUES ('calendar_listing'), ('review_listing'), ('listing_calendar'), ('listing_neighbourhood')
) AS relations (relation)
LEFT JOIN children USING (relation)
GROUP BY relation
