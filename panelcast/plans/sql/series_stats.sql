-- uses: build_features
SELECT store_id, item_id, count(*) AS n_rows, count(sales) AS n_sales,
       coalesce(sum(sales), 0)::BIGINT AS total_sales, avg(sales) AS mean_sales,
       count(*) FILTER (sales = 0) / count(*) AS zero_pct,
       10 * count(*) FILTER (sales = 0) < 7 * count(*) AS active
FROM build_features
GROUP BY store_id, item_id
