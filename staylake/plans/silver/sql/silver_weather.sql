-- Per site and instant the record that was delivered last.
SELECT * EXCLUDE (fetched_at, position) FROM weather_readings
QUALIFY row_number() OVER (
    PARTITION BY site_id, observed_at ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
