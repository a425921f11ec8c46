WITH {{clean_panel}}, {{bar_features}},
last_rows AS (SELECT ticker, ret5 FROM bar_features_flagged WHERE is_last),
q AS (SELECT quantile_cont(ret5, 0.05) AS p5, quantile_cont(ret5, 0.95) AS p95 FROM last_rows)
SELECT ticker, ret5,
       CASE WHEN ret5 IS NULL THEN NULL
            ELSE least(greatest((ret5 - p5) / greatest(1e-9, p95 - p5), 0.0), 1.0) END AS scaled
FROM last_rows, q
