WITH {{clean_panel}},
means AS (
    SELECT ticker, date,
           CASE WHEN count(*) OVER (w ROWS 4 PRECEDING) = 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS ma5,
           CASE WHEN count(*) OVER (w ROWS 9 PRECEDING) = 10 THEN avg(close) OVER (w ROWS 9 PRECEDING) END AS ma10,
           CASE WHEN count(*) OVER (w ROWS 19 PRECEDING) = 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma20,
           CASE WHEN count(*) OVER (w ROWS 49 PRECEDING) = 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS ma50,
           CASE WHEN count(*) OVER (w ROWS 19 PRECEDING) = 20 THEN avg(volume) OVER (w ROWS 19 PRECEDING) END AS avgvol20
    FROM panel
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, ma5, ma10, ma20, ma50, avgvol20,
       CASE WHEN ma20 IS NULL OR ma50 IS NULL THEN NULL ELSE CAST(ma20 > ma50 AS INTEGER) END AS trend_up
FROM means
