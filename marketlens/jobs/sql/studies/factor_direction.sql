WITH {{clean_panel}}, {{bar_features}},
rows_ahead AS (
    SELECT date, dist_to_hh, vratio, ret5, CAST(round(ma20, 9) > round(ma50, 9) AS INTEGER) AS trend_up,
           lead(close, 5) OVER (PARTITION BY ticker ORDER BY date) / close - 1 AS fwd
    FROM bar_features_flagged
),
long AS (
    SELECT date, 'dist_to_hh' AS factor, dist_to_hh AS v, fwd FROM rows_ahead
    UNION ALL SELECT date, 'trend_up', trend_up, fwd FROM rows_ahead
    UNION ALL SELECT date, 'vratio', vratio, fwd FROM rows_ahead
    UNION ALL SELECT date, 'ret5', ret5, fwd FROM rows_ahead
),
complete AS (SELECT * FROM long WHERE v IS NOT NULL AND fwd IS NOT NULL),
ranked AS (
    SELECT date, factor, v, fwd,
           rank() OVER (PARTITION BY factor, date ORDER BY v) + (count(*) OVER (PARTITION BY factor, date, v) - 1) / 2.0 AS rv,
           rank() OVER (PARTITION BY factor, date ORDER BY fwd) + (count(*) OVER (PARTITION BY factor, date, fwd) - 1) / 2.0 AS rf
    FROM complete
),
daily AS (
    SELECT factor, date, corr(rv, rf) AS ic FROM ranked
    GROUP BY factor, date HAVING min(v) < max(v) AND min(fwd) < max(fwd)
)
SELECT f.factor, count(ic) AS dates, avg(ic) AS mean_ic, stddev_samp(ic) AS std_ic, CAST(sign(avg(ic)) AS INTEGER) AS direction,
       sign(avg(ic)) = any_value(f.rewarded) AS agrees
FROM (VALUES ('dist_to_hh', -1), ('trend_up', 1), ('vratio', 1), ('ret5', 1)) AS f(factor, rewarded)
LEFT JOIN daily d ON d.factor = f.factor
GROUP BY f.factor
