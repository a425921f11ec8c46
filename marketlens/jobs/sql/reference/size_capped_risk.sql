WITH {{clean_panel}}, {{bar_features}},
last_rows AS (SELECT ticker, close AS price, atr14 FROM bar_features_flagged WHERE is_last AND atr14 IS NOT NULL),
levels AS (
    SELECT *, price <= 0 OR atr14 <= 0 AS bad, greatest(0.01, price - 2 * atr14) AS stop0,
           price - greatest(0.01, price - 2 * atr14) AS risk
    FROM last_rows
)
SELECT ticker, price,
       CASE WHEN bad THEN 0.0 ELSE stop0 END AS stop,
       CASE WHEN bad THEN 0.0 ELSE price + 2 * risk END AS target,
       CAST(CASE WHEN bad OR risk <= 0 THEN 0 ELSE least(floor(250.0 / risk), floor(5000.0 / price)) END AS BIGINT) AS shares
FROM levels
