WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT false, item_id, text FROM benchmark
),
terms AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE is_document GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
corpus AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM sizes),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term
),
scores AS (
    SELECT id AS item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM terms JOIN postings USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus
    WHERE NOT is_document
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
