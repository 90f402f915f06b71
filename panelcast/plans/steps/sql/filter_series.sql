-- uses: prepare_panel
SELECT store_id, item_id, date, sales
FROM prepare_panel
WHERE item_id = (
    SELECT item_id FROM prepare_panel GROUP BY store_id, item_id
    ORDER BY coalesce(sum(sales), 0) DESC, store_id, item_id LIMIT 1
)
