WITH {{clean_panel}}, {{bar_features}},
loads AS (
    SELECT ticker, date, max(loaded_at) OVER (w ROWS 20 PRECEDING) AS known_at, lead(loaded_at) OVER w AS next_loaded_at
    FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT f.ticker, f.date, close, ret1, ret5, ma5, ma10, ma20, std20, vol20, rsi14, next_close, y, known_at,
       CASE WHEN next_loaded_at IS NOT NULL THEN greatest(known_at, next_loaded_at) END AS label_known_at
FROM bar_features_flagged f JOIN loads l ON l.ticker = f.ticker AND l.date = f.date
WHERE ret1 IS NOT NULL AND ret5 IS NOT NULL AND ma5 IS NOT NULL AND ma10 IS NOT NULL AND ma20 IS NOT NULL
  AND std20 IS NOT NULL AND vol20 IS NOT NULL AND rsi14 IS NOT NULL
