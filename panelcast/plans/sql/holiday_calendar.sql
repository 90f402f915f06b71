WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(date)) - 1, 1, 1), make_date(year(max(date)) + 1, 12, 31), INTERVAL 1 DAY
    ))::DATE AS date
    FROM retail_calendar
), counted AS (
    SELECT date, strftime(date, '%b %d') AS fixed, strftime(date, '%b %a') AS floating,
           row_number() OVER (PARTITION BY year(date), floating ORDER BY date) AS nth,
           row_number() OVER (PARTITION BY year(date), floating ORDER BY date DESC) AS nth_last
    FROM days
), named AS (
    SELECT date, CASE
        WHEN fixed = 'Jan 01' THEN 'new_year'
        WHEN fixed = 'Jun 19' AND year(date) >= 2021 THEN 'juneteenth'
        WHEN fixed = 'Jul 04' THEN 'independence'
        WHEN fixed = 'Nov 11' THEN 'veterans'
        WHEN fixed = 'Dec 25' THEN 'christmas'
        WHEN floating = 'Jan Mon' AND nth = 3 THEN 'civil_rights'
        WHEN floating = 'Feb Mon' AND nth = 3 THEN 'presidents'
        WHEN floating = 'May Mon' AND nth_last = 1 THEN 'memorial'
        WHEN floating = 'Sep Mon' AND nth = 1 THEN 'labor'
        WHEN floating = 'Oct Mon' AND nth = 2 THEN 'columbus'
        WHEN floating = 'Nov Thu' AND nth = 4 THEN 'thanksgiving'
    END AS holiday
    FROM counted
)
SELECT * FROM (
    SELECT date, holiday, false AS observed FROM named
    UNION ALL SELECT date - 1, holiday, true FROM named WHERE isodow(date) = 6
    UNION ALL SELECT date + 1, holiday, true FROM named WHERE isodow(date) = 7
)
WHERE holiday IS NOT NULL AND year(date) IN (SELECT year(date) FROM retail_calendar)
