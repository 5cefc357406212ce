-- Each page's first two compressed files, and the first listing file among them.
WITH taken AS (
    SELECT
        page_id,
        (row_number() OVER (PARTITION BY page_id ORDER BY min(position)))::INT AS place,
        link,
        split_part(link, '/', -3) || '_' || split_part(link, '/', -1) AS local_name
    FROM page_links
    WHERE link LIKE '%.csv.gz'
    GROUP BY page_id, link
    QUALIFY place <= 2
)
SELECT
    page_id, place AS position, link, local_name,
    place IS NOT DISTINCT FROM
        min(place) FILTER (local_name LIKE '%listings%') OVER (PARTITION BY page_id)
        AS is_listing_pick
FROM taken
