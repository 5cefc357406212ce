-- The groups of documents whose sets of five-word shingles have a similarity of 0.8 or more.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, translate(
        shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS shingle
    FROM (
        SELECT doc_id, string_agg(word, ' ') OVER five AS shingle
        FROM placed_words
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 0 OR count(*) OVER five = 5
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM sized AS one
    JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    doc_id,
    coalesce(any_value(size), 0) AS n_shingles,
    min(reached) AS component_id,
    min(reached) = doc_id AS kept,
    coalesce(any_value(partners), 0) AS n_links
FROM reachable
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
LEFT JOIN (
    SELECT one AS doc_id, count(*) AS partners FROM links WHERE one <> other GROUP BY one
) USING (doc_id)
GROUP BY doc_id
