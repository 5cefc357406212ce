-- The nearest top-rated place of each listing.
SELECT listing_id, price, xid, poi_name, km AS distance_km
FROM latest_listings
LEFT JOIN (SELECT * FROM place_distances WHERE rate >= 3) USING (listing_id)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY round(km * 1e6), xid) = 1
