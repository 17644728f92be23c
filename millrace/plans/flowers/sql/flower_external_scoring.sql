SELECT
    sample_id,
    species_index,
    CAST(CASE
        WHEN (isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width))
            IS NOT TRUE THEN NULL
        WHEN petal_width <= 1.75 THEN if(petal_length <= 4.65, 2, 0)
        WHEN petal_length <= 6.55 THEN if(petal_width <= 3.15, 0, 1)
        ELSE if(sepal_length <= 6.85, 0, 1)
    END AS DOUBLE) AS result
FROM flowers
LEFT JOIN (
    SELECT species, CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS species_index
    FROM flowers
    WHERE species IS NOT NULL
    GROUP BY species
) USING (species)
