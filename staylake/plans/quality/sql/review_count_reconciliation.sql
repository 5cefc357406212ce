-- Stated review counts next to the reviews dated before each snapshot.
SELECT
    snapshot_date, listing.listing_id,
    number_of_reviews AS stated_reviews,
    count(review_id) AS counted_reviews,
    count(review_id) FILTER (snapshot_date - review_date <= 365) AS recent_reviews,
    max(review_date) AS last_review,
    number_of_reviews - count(review_id) AS difference
FROM silver_listings AS listing
LEFT JOIN silver_reviews AS review
    ON review.listing_id = listing.listing_id AND review_date < snapshot_date
GROUP BY snapshot_date, listing.listing_id, number_of_reviews
