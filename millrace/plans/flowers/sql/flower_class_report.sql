-- uses: flower_external_scoring.sql
WITH evaluated AS (
    SELECT species_index AS truth, result AS guess
    FROM flower_external_scoring
    WHERE species_index IS NOT NULL AND result IS NOT NULL
),
sides AS (
    SELECT truth AS class, true AS is_label, truth = guess AS hit FROM evaluated
    UNION ALL
    SELECT guess, false, false FROM evaluated
)
SELECT
    class,
    count(*) FILTER (is_label) AS labelled,
    count(*) FILTER (NOT is_label) AS predicted,
    count(*) FILTER (hit) AS hits,
    if(hits = 0, 0, hits / predicted) AS "precision",
    if(hits = 0, 0, hits / labelled) AS recall,
    if(hits = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
FROM sides
GROUP BY class
