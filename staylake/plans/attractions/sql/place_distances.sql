-- The distance from every listing to every place that has coordinates.
SELECT listing_id, xid, poi_name, rate, kinds, 2 * 6371 * asin(least(1, sqrt(
    sin(radians(place.latitude - listing.latitude) / 2) ^ 2
    + cos(radians(listing.latitude)) * cos(radians(place.latitude))
    * sin(radians(place.longitude - listing.longitude) / 2) ^ 2
))) AS km
FROM latest_listings AS listing
JOIN silver_pois AS place ON place.latitude IS NOT NULL
