-- uses: constraint_values.sql
SELECT if(metric = 'Size', 'Dataset', 'Column') AS entity, instance, metric AS name, value
FROM constraint_values
