WITH {{clean_panel}},
t AS (
    SELECT ticker, date,
           CASE WHEN high IS NULL OR low IS NULL THEN NULL
                WHEN lag(close) OVER (PARTITION BY ticker ORDER BY date) IS NULL THEN high - low
                ELSE greatest(high - low,
                              abs(high - lag(close) OVER (PARTITION BY ticker ORDER BY date)),
                              abs(low - lag(close) OVER (PARTITION BY ticker ORDER BY date)))
           END AS tr
    FROM panel
)
SELECT ticker, date,
       CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr14
FROM t
WINDOW w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
