-- The distinct links, with the pages that hold them.
SELECT
    link, count(DISTINCT page_id) AS pages,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM page_links
GROUP BY link
