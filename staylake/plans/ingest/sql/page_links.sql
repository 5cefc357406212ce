-- Every link to the city's data files, with its place on its page.
SELECT page_id, fetched_at, generate_subscripts(links, 1)::INT AS position, unnest(links) AS link
FROM (
    SELECT *, regexp_extract_all(
        html, '(?i)https?://data\.stays\.example/norvia/mt/metropol/[^\s\v<>"'']*'
    ) AS links
    FROM index_pages
)
