-- uses: parsed_price_lines
SELECT * EXCLUDE (delivered_at) FROM parsed_price_lines
