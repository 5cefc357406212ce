-- The three labels of each spelling of a property type.
SELECT
    property_type,
    CASE
        WHEN property_type ILIKE '%entire%' THEN 'Entire Property'
        WHEN property_type ILIKE '%private room%' THEN 'Private Room'
        WHEN property_type ILIKE '%shared room%' THEN 'Shared Room'
        WHEN property_type ILIKE '%room in%' THEN 'Hotel/Hostel Room'
        ELSE 'Other'
    END AS property_category,
    CASE
        WHEN regexp_matches(property_type, 'hotel|hostel', 'i') THEN 'Commercial'
        WHEN regexp_matches(
            property_type, 'home|house|apartment|condo|villa|cabin|cottage|loft', 'i'
        ) THEN 'Residential'
        WHEN regexp_matches(property_type, 'boat|cave|dome|tiny|camper|rv', 'i')
            THEN 'Unique/Alternative'
        ELSE 'Other'
    END AS accommodation_type,
    CASE
        WHEN property_type ILIKE '%condo%' THEN 'Condo/Apartment'
        WHEN regexp_matches(property_type, 'house|home', 'i') THEN 'House'
        WHEN regexp_matches(property_type, 'villa|mansion', 'i') THEN 'Luxury'
        WHEN property_type ILIKE '%hotel%' THEN 'Hotel'
        WHEN property_type ILIKE '%hostel%' THEN 'Hostel'
        WHEN property_type ILIKE '%boat%' THEN 'Watercraft'
        WHEN regexp_matches(property_type, 'cave|dome|tiny', 'i') THEN 'Unique'
        ELSE 'Standard'
    END AS property_subtype,
    count(*) AS listing_rows
FROM listings
GROUP BY property_type
