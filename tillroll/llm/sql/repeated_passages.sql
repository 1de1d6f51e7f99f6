WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
    FROM split
),
windows AS (
    SELECT *,
           CASE WHEN place + 49 <= total THEN md5(string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           )) END AS sequence
    FROM words
),
judged AS (
    SELECT *, sequence IS NOT NULL AND min(doc_id) OVER (PARTITION BY sequence) < doc_id AS repeated
    FROM windows
),
covered AS (
    SELECT *,
           bool_or(repeated) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
           ) AS removed
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
