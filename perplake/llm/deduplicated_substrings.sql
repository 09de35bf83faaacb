WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, coalesce(strlen(text), 0) AS n_bytes FROM documents
), bytes AS (
    SELECT doc_id, place, substr(digits, 2 * place + 1, 200) AS ahead
    FROM (SELECT doc_id, digits, unnest(range(n_bytes)) AS place FROM texts)
), starts AS (
    SELECT doc_id, place, ahead[:2] AS byte,
           length(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM bytes
), covered AS (
    SELECT doc_id, place, byte, bool_or(repeats) OVER (own ROWS 99 PRECEDING) AS removed,
           coalesce(bool_or(repeats) OVER (own ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING), false) AS follows_removed
    FROM starts WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (WHERE removed) AS n_removed,
       count(*) FILTER (WHERE removed AND NOT follows_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (WHERE NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id, n_bytes
