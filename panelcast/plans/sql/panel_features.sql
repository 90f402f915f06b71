-- uses: prepare_panel
SELECT *,
       lag(sales, 7) OVER series::DOUBLE AS lag_7,
       lag(sales, 14) OVER series::DOUBLE AS lag_14,
       lag(sales, 28) OVER series::DOUBLE AS lag_28,
       CASE WHEN count(sales) OVER last_7 = 7 THEN avg(sales) OVER last_7 END AS rolling_mean_7,
       CASE WHEN count(sales) OVER last_28 = 28 THEN avg(sales) OVER last_28 END AS rolling_mean_28,
       CASE WHEN count(sales) OVER last_7 = 7 THEN stddev_samp(sales) OVER last_7 END AS rolling_std_7,
       CASE WHEN count(sales) OVER last_28 = 28 THEN stddev_samp(sales) OVER last_28 END AS rolling_std_28,
       (isodow(date) - 1)::INT AS day_of_week,
       day(date)::INT AS day_of_month,
       week(date)::INT AS week_of_year,
       month(date)::INT AS month,
       year(date)::INT AS year,
       (isodow(date) >= 6)::INT AS is_weekend,
       (event_name_1 IS NOT NULL)::INT AS has_event,
       coalesce(CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'NV' THEN snap_nv END, 0) AS snap_flag,
       sell_price - lag(sell_price) OVER series AS price_change
FROM (
    SELECT * REPLACE (last_value(sell_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY date) AS sell_price)
    FROM prepare_panel
)
WINDOW series AS (PARTITION BY id ORDER BY date),
       last_7 AS (PARTITION BY id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       last_28 AS (PARTITION BY id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
