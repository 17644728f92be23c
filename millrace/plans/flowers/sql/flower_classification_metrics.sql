-- uses: flower_external_scoring.sql
SELECT
    count(*) AS row_count,
    avg(hit) AS accuracy,
    1 - avg(hit) AS error_rate,
    avg(label_precision) AS weighted_precision,
    avg(label_recall) AS weighted_recall,
    avg(coalesce(2 * label_precision * label_recall / nullif(label_precision + label_recall, 0), 0)) AS f1
FROM (
    SELECT
        CAST(species_index = result AS INTEGER) AS hit,
        coalesce(sum(hit) OVER (PARTITION BY species_index) / predictions, 0) AS label_precision,
        avg(hit) OVER (PARTITION BY species_index) AS label_recall
    FROM flower_external_scoring
    LEFT JOIN (
        SELECT result AS predicted, count(*) AS predictions
        FROM flower_external_scoring
        WHERE species_index IS NOT NULL
        GROUP BY result
    ) ON predicted = species_index
    WHERE species_index IS NOT NULL AND result IS NOT NULL
)
