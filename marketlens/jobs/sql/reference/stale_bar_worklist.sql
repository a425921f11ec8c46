WITH {{clean_panel}},
last_bars AS (SELECT ticker, max(date) AS last_date FROM panel GROUP BY ticker)
SELECT ticker, last_date FROM last_bars
WHERE last_date < (SELECT max(date) + 1 FROM panel) - INTERVAL 3 DAY
