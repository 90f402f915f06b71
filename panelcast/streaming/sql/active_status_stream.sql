-- uses: merged_panel
WITH counted AS (
    SELECT store_id, item_id,
           CASE WHEN date >= (SELECT min(date) + 28 FROM wide_panel)
                THEN [merged_panel.sales, wide_panel.sales] END AS v
    FROM merged_panel LEFT JOIN wide_panel USING (store_id, item_id, date)
)
SELECT store_id, item_id, count(v[1]) AS n_days, count(*) FILTER (v[1] = 0) AS n_zero,
       n_zero / nullif(n_days, 0) AS zero_pct, 10 * n_zero < 7 * n_days AS active,
       10 * count(*) FILTER (v[2] = 0) < 7 * count(v[2]) AS was_active
FROM counted
GROUP BY store_id, item_id
