WITH {{clean_panel}},
d AS (
    SELECT ticker, date, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS diff FROM panel
),
m AS (
    SELECT ticker, date, count(diff) OVER w14 AS n,
           avg(CASE WHEN diff > 0 THEN diff ELSE 0 END) OVER w14 AS up,
           avg(CASE WHEN diff < 0 THEN -diff ELSE 0 END) OVER w14 AS down
    FROM d
    WINDOW w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
)
SELECT ticker, date, CASE WHEN n = 14 THEN 100 - 100 / (1 + up / (down + 1e-9)) END AS rsi14 FROM m
