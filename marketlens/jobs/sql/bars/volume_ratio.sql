WITH {{clean_panel}}
SELECT ticker, date,
       CASE WHEN count(volume) OVER w20 = 20 THEN volume / (avg(volume) OVER w20 + 1e-9) END AS vratio
FROM panel
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
