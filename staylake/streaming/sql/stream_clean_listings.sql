-- The clean and rejected rows of each listing file.
SELECT
    source_file,
    count(*) FILTER (passes) AS clean_rows,
    count(*) FILTER (NOT passes) AS rejected_rows,
    count(DISTINCT id) FILTER (passes) AS listings,
    avg(amount::DOUBLE) FILTER (passes) AS avg_price
FROM priced_listings
GROUP BY source_file
