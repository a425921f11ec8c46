WITH {{clean_panel}}, {{bar_features}}
SELECT ticker, date, close, ret1, ret5, ma5, ma10, ma20, std20, vol20, rsi14, next_close, y
FROM bar_features_flagged
WHERE ret1 IS NOT NULL AND ret5 IS NOT NULL AND ma5 IS NOT NULL AND ma10 IS NOT NULL AND ma20 IS NOT NULL
  AND std20 IS NOT NULL AND vol20 IS NOT NULL AND rsi14 IS NOT NULL
