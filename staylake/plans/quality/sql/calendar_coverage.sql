-- The calendars that lack nights between the first and last night of their file.
WITH spans AS (
    SELECT source_file, min(stay_date) AS first_night, max(stay_date) - min(stay_date) + 1 AS nights
    FROM listing_calendar
    GROUP BY source_file
),
expected AS (
    SELECT source_file, listing_id, nights, first_night + unnest(range(nights))::INT AS stay_date
    FROM (SELECT DISTINCT source_file, listing_id FROM listing_calendar)
    JOIN spans USING (source_file)
),
missing AS (
    SELECT *, stay_date - (
        row_number() OVER (PARTITION BY source_file, listing_id ORDER BY stay_date)
    )::INT AS gap
    FROM expected
    ANTI JOIN listing_calendar USING (source_file, listing_id, stay_date)
)
SELECT
    source_file, listing_id,
    (nights - count(*))::INT AS nights_present,
    count(*)::INT AS nights_missing,
    min(stay_date) AS first_missing,
    list_max(map_values(histogram(gap)))::INT AS longest_gap
FROM missing
GROUP BY source_file, listing_id, nights
