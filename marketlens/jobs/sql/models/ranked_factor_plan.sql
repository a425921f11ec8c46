WITH {{clean_panel}}, {{bar_features}}, {{latest_caps}},
factor_rows AS (
    SELECT f.ticker, f.close, f.vratio, f.ret5, f.dist_to_hh, f.atr14, c.market_cap_m,
           CAST(round(f.ma20, 9) > round(f.ma50, 9) AS INTEGER) AS trend_up
    FROM bar_features_flagged f JOIN latest_caps c ON c.ticker = f.ticker
    WHERE f.is_last AND f.bar >= 120 AND f.avgvol20 >= 20000 AND c.market_cap_m IS NOT NULL
),
q AS (
    SELECT quantile_cont(dist_to_hh, [0.05, 0.95]) AS d, quantile_cont(vratio, [0.05, 0.95]) AS v, quantile_cont(ret5, [0.05, 0.95]) AS r
    FROM factor_rows
),
scored AS (
    SELECT f.*, 0.35 * (1 - least(greatest((dist_to_hh - d[1]) / greatest(1e-9, d[2] - d[1]), 0), 1)) + 0.25 * trend_up
                + 0.2 * least(greatest((vratio - v[1]) / greatest(1e-9, v[2] - v[1]), 0), 1)
                + 0.2 * least(greatest((ret5 - r[1]) / greatest(1e-9, r[2] - r[1]), 0), 1) AS score
    FROM factor_rows f, q
),
rated AS (
    SELECT *, CASE WHEN round(score, 9) >= 0.7 THEN 'Strong Buy' WHEN round(score, 9) >= 0.55 THEN 'Buy'
                   WHEN round(score, 9) >= 0.45 THEN 'Watch' ELSE 'Avoid' END AS rating,
           CASE WHEN market_cap_m >= 20000 THEN 'large' WHEN market_cap_m >= 7000 THEN 'mid' ELSE 'micro' END AS tier,
           CASE WHEN atr14 IS NOT NULL THEN greatest(0.01, close - 2 * atr14) END AS stop
    FROM scored
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tier ORDER BY round(score, 9) DESC, market_cap_m DESC, ticker) AS rank FROM rated
)
SELECT tier, CAST(rank AS INTEGER) AS rank, ticker, close, market_cap_m, score, rating, stop,
       close + (CASE WHEN rating = 'Strong Buy' THEN 2.5 ELSE 2 END) * (close - stop) AS target,
       CAST(CASE WHEN atr14 > 0 AND close > stop THEN least(floor(round(250 / (close - stop), 6)), floor(round(5000 / close, 6))) ELSE 0 END AS BIGINT) AS shares
FROM ranked WHERE rank <= 10
