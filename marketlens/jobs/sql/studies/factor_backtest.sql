WITH {{clean_panel}}, {{bar_features}},
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM panel)),
outcomes AS (
    SELECT b.ticker, b.date, c.i, b.dist_to_hh, b.vratio, b.ret5, CAST(round_even(ma20, 9) > round_even(ma50, 9) AS INTEGER) AS trend_up,
           later.close / b.close - 1 AS fwd
    FROM bar_features b JOIN calendar c ON c.date = b.date
    LEFT JOIN calendar ahead ON ahead.i = c.i + 5
    LEFT JOIN panel later ON later.ticker = b.ticker AND later.date = ahead.date
),
long AS (
    UNPIVOT (SELECT i, ticker, fwd, dist_to_hh, CAST(trend_up AS DOUBLE) AS trend_up, vratio, ret5 FROM outcomes WHERE fwd IS NOT NULL)
    ON dist_to_hh, trend_up, vratio, ret5 INTO NAME factor VALUE v
),
ranked AS (
    SELECT i, factor, v, fwd,
           rank() OVER (PARTITION BY factor, i ORDER BY v) + (count(*) OVER (PARTITION BY factor, i, v) - 1) / 2.0 AS rv,
           rank() OVER (PARTITION BY factor, i ORDER BY fwd) + (count(*) OVER (PARTITION BY factor, i, fwd) - 1) / 2.0 AS rf
    FROM long
),
daily AS (SELECT factor, i, corr(rv, rf) AS ic FROM ranked GROUP BY factor, i HAVING min(v) < max(v) AND min(fwd) < max(fwd)),
fixed AS (SELECT * FROM (VALUES ('dist_to_hh', -1, 0.35), ('trend_up', 1, 0.25), ('vratio', 1, 0.2), ('ret5', 1, 0.2)) AS f(factor, sign, weight)),
signs AS (
    SELECT 'fixed' AS mode, c.i, f.factor, f.weight, f.sign, f.sign AS usual FROM calendar c CROSS JOIN fixed f
    UNION ALL
    SELECT 'learned', c.i, f.factor, any_value(f.weight),
           coalesce(nullif(sign(round_even(avg(d.ic), 9)), 0), any_value(f.sign)), any_value(f.sign)
    FROM calendar c CROSS JOIN fixed f LEFT JOIN daily d ON d.factor = f.factor AND d.i <= c.i - 5
    GROUP BY c.i, f.factor
),
complete AS (SELECT * FROM outcomes WHERE dist_to_hh IS NOT NULL AND trend_up IS NOT NULL AND vratio IS NOT NULL AND ret5 IS NOT NULL),
bounds AS (
    SELECT i, quantile_cont(dist_to_hh, [0.05, 0.95]) AS qd, quantile_cont(vratio, [0.05, 0.95]) AS qv, quantile_cont(ret5, [0.05, 0.95]) AS qr
    FROM complete GROUP BY i
),
scaled AS (
    UNPIVOT (
        SELECT c.i, c.date, c.ticker, coalesce(c.fwd, 'NaN'::DOUBLE) AS fwd, CAST(c.trend_up AS DOUBLE) AS trend_up,
               least(1.0, greatest(0.0, (dist_to_hh - qd[1]) / greatest(1e-9, qd[2] - qd[1]))) AS dist_to_hh,
               least(1.0, greatest(0.0, (vratio - qv[1]) / greatest(1e-9, qv[2] - qv[1]))) AS vratio,
               least(1.0, greatest(0.0, (ret5 - qr[1]) / greatest(1e-9, qr[2] - qr[1]))) AS ret5
        FROM complete c JOIN bounds b ON b.i = c.i
    ) ON dist_to_hh, trend_up, vratio, ret5 INTO NAME factor VALUE p
),
scores AS (
    SELECT s.mode, c.date, c.ticker, CASE WHEN isnan(any_value(c.fwd)) THEN NULL ELSE any_value(c.fwd) END AS fwd,
           round_even(sum(s.weight * CASE WHEN s.sign < 0 THEN 1 - c.p ELSE c.p END), 9) AS score,
           coalesce(list_sort(list(s.factor) FILTER (s.sign <> s.usual)), []) AS turned
    FROM scaled c JOIN signs s ON s.i = c.i AND s.factor = c.factor
    GROUP BY s.mode, c.date, c.ticker
),
placed AS (SELECT *, row_number() OVER (PARTITION BY mode, date ORDER BY score DESC, ticker) AS place FROM scores)
SELECT mode, date, any_value(turned) AS turned, count(*) AS scored, avg(fwd) FILTER (place <= 10) AS mean_fwd, avg(fwd) AS market_fwd
FROM placed GROUP BY mode, date
