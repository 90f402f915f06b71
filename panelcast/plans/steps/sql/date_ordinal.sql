-- uses: distinct_dates
SELECT date, (row_number() OVER (ORDER BY date) - 1)::INT AS ordinal FROM distinct_dates
