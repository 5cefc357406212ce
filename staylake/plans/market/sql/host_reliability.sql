-- Hosts ranked by the mean of response rate, acceptance rate and superhost percentage.
SELECT
    host_id,
    count(*) AS observations,
    count(DISTINCT listing_id) AS listings,
    avg(response_rate) AS avg_response_rate,
    avg(acceptance_rate) AS avg_acceptance_rate,
    100 * avg(is_superhost::INT) AS superhost_percent,
    sum(response_rate + acceptance_rate + 100 * is_superhost::INT) / (3 * count(*)) AS reliability,
    rank() OVER (ORDER BY reliability DESC, observations DESC) AS reliability_rank
FROM silver_listings
WHERE COLUMNS(['host_id', 'response_rate', 'acceptance_rate', 'is_superhost']) IS NOT NULL
GROUP BY host_id
