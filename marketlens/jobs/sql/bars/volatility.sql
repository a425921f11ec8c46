WITH {{clean_panel}},
r AS (
    SELECT ticker, date, close, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret1 FROM panel
)
SELECT ticker, date,
       CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS std20,
       CASE WHEN count(ret1) OVER w20 = 20 THEN stddev_samp(ret1) OVER w20 END AS vol20
FROM r
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
