WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS passage_words
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, passage_words = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1 AS repeated
    FROM passages
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY number ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
