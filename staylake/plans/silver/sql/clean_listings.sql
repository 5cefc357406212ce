-- The typed, filtered and categorised listing table.
SELECT * EXCLUDE (raw) FROM passing_listings
