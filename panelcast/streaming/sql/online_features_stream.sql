-- uses: merged_panel
WITH known AS (
    SELECT store_id, item_id, sales, max(date) OVER (PARTITION BY id) + 1 AS next_date, next_date - date AS back
    FROM merged_panel
    WHERE sales IS NOT NULL
)
SELECT store_id, item_id, next_date AS date,
       max(sales) FILTER (back = 7)::DOUBLE AS lag_7,
       max(sales) FILTER (back = 14)::DOUBLE AS lag_14,
       max(sales) FILTER (back = 28)::DOUBLE AS lag_28,
       CASE WHEN count(*) FILTER (back <= 7) = 7 THEN avg(sales) FILTER (back <= 7) END AS rolling_mean_7,
       CASE WHEN count(*) FILTER (back <= 28) = 28 THEN avg(sales) FILTER (back <= 28) END AS rolling_mean_28,
       CASE WHEN count(*) FILTER (back <= 7) = 7 THEN stddev_samp(sales) FILTER (back <= 7) END AS rolling_std_7,
       CASE WHEN count(*) FILTER (back <= 28) = 28 THEN stddev_samp(sales) FILTER (back <= 28) END AS rolling_std_28
FROM known
GROUP BY store_id, item_id, next_date
