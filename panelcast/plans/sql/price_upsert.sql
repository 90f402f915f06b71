-- uses: listed_prices, parsed_price_lines
SELECT store_id, item_id, wm_yr_wk,
       CASE WHEN file_id IS NULL THEN listed.sell_price ELSE line.sell_price END AS sell_price, file_id,
       CASE WHEN listed.store_id IS NULL THEN 'inserted'
            WHEN file_id IS NOT NULL AND line.sell_price IS DISTINCT FROM listed.sell_price THEN 'updated'
            ELSE 'unchanged'
       END AS status
FROM listed_prices listed
FULL JOIN (
    SELECT * FROM parsed_price_lines
    WHERE error IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY delivered_at DESC, file_id DESC, line_no DESC
    ) = 1
) line USING (store_id, item_id, wm_yr_wk)
