WITH {{clean_panel}}, {{bar_features}}
SELECT ticker, date, close,
       CASE WHEN prev_close <= 0 THEN 0.0 ELSE close / prev_close - 1 END AS gap,
       CASE WHEN mean_vol_upto20 = 0 THEN NULL ELSE volume / mean_vol_upto20 END AS rel_vol,
       close * volume AS dollar_vol
FROM bar_features_flagged
WHERE is_last AND bar >= 3
