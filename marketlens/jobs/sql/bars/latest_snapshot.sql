WITH {{clean_panel}}, {{bar_features}},
complete AS (
    SELECT *, max(date) OVER (PARTITION BY ticker) AS last_complete
    FROM bar_features_flagged
    WHERE vratio IS NOT NULL AND ret5 IS NOT NULL AND dist_to_hh IS NOT NULL AND trend_up IS NOT NULL
      AND atr14 IS NOT NULL AND avgvol20 IS NOT NULL
)
SELECT ticker, date, close, vratio, ret5, dist_to_hh, trend_up, atr14, avgvol20
FROM complete WHERE date = last_complete
