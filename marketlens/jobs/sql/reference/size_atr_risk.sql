WITH {{clean_panel}}, {{bar_features}},
last_rows AS (SELECT ticker, close, atr14 FROM bar_features_flagged WHERE is_last AND atr14 IS NOT NULL),
levels AS (SELECT *, greatest(0.01, close - 2 * atr14) AS stop, close + 3 * atr14 AS target FROM last_rows)
SELECT ticker, close, atr14, stop, target,
       CAST(CASE WHEN atr14 <= 0 THEN 0 ELSE floor(1000.0 / greatest(0.01, close - stop)) END AS BIGINT) AS size
FROM levels
