WITH {{clean_panel}},
per_ticker AS (
    SELECT ticker, count(*) AS bars, max(date) AS last_date, arg_max(close, date) AS last_close
    FROM panel GROUP BY ticker
),
last20 AS (
    SELECT ticker, CASE WHEN count(*) = 20 THEN avg(volume) END AS avg_vol20
    FROM (SELECT ticker, volume, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS back FROM panel)
    WHERE back <= 20 GROUP BY ticker
)
SELECT p.ticker, p.bars, p.last_date, p.last_close, l.avg_vol20
FROM per_ticker p JOIN last20 l ON p.ticker = l.ticker
WHERE p.bars >= 150 AND p.last_close >= 0.20 AND l.avg_vol20 >= 10000
