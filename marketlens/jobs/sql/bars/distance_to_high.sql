WITH {{clean_panel}}
SELECT ticker, date,
       CASE WHEN row_number() OVER w >= 60
            THEN close / max(close) OVER (w ROWS 251 PRECEDING) - 1 END AS dist_to_hh
FROM panel
WINDOW w AS (PARTITION BY ticker ORDER BY date)
