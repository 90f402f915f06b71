-- uses: matrix_rows, feature_names
WITH variables AS (SELECT feature AS name, place FROM feature_names UNION ALL SELECT 'sales', 18)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_rows,
       nullif(corr(v[a.place], v[b.place]), 'NaN'::DOUBLE) AS correlation
FROM (SELECT list_append(features, sales) AS v FROM matrix_rows), variables a JOIN variables b ON a.place < b.place
GROUP BY ALL
