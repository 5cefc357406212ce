-- The compressed files on offer and the state of their download.
SELECT
    link,
    split_part(link, '/', -1) AS file_name,
    split_part(link, '/', -3) || '_' || file_name AS local_name,
    try_cast(regexp_extract(split_part(link, '/', -3), '^\d{4}-\d\d-\d\d$') AS DATE)
        AS snapshot_date,
    count(file_id) AS attempts,
    CASE
        WHEN attempts = 0 THEN 'pending'
        WHEN bool_or(http_status = 200) THEN 'downloaded'
        ELSE 'failed'
    END AS state
FROM extract_snapshot_links
LEFT JOIN archive_files ON url = link
WHERE link LIKE '%.csv.gz'
GROUP BY link
