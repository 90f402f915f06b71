-- uses: active_panel
WITH zeros AS (
    SELECT *, date - row_number() OVER (PARTITION BY id ORDER BY date)::INT AS run
    FROM panel_features SEMI JOIN active_panel USING (id)
    WHERE sales = 0
)
SELECT store_id, item_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS n_days,
       first(rolling_mean_28 ORDER BY date) AS mean_before, max(date) = (SELECT max(date) FROM prepare_panel) AS ongoing
FROM zeros
GROUP BY store_id, item_id, run
HAVING count(*) >= 28
