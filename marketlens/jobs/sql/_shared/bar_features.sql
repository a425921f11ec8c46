-- Per-bar indicators over the clean panel (requires the clean_panel block first).
-- Each rolling value is null until its frame holds the full number of bars.
lagged AS (
    SELECT *,
           row_number() OVER w AS bar,
           lag(close) OVER w AS prev_close,
           close / lag(close, 1) OVER w - 1 AS ret1,
           close / lag(close, 5) OVER w - 1 AS ret5,
           close - lag(close) OVER w AS diff,
           lead(close) OVER w AS next_close
    FROM panel
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
ranged AS (
    SELECT *,
           CASE WHEN high IS NULL OR low IS NULL THEN NULL
                WHEN prev_close IS NULL THEN high - low
                ELSE greatest(high - low, abs(high - prev_close), abs(low - prev_close)) END AS tr
    FROM lagged
),
bar_features AS (
    SELECT ticker, date, open, high, low, close, volume, bar, prev_close, ret1, ret5, next_close,
           CASE WHEN next_close IS NULL THEN NULL ELSE CAST(next_close > close AS INTEGER) END AS y,
           CASE WHEN bar >= 5 THEN avg(close) OVER (w ROWS 4 PRECEDING) END AS ma5,
           CASE WHEN bar >= 10 THEN avg(close) OVER (w ROWS 9 PRECEDING) END AS ma10,
           CASE WHEN bar >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS ma20,
           CASE WHEN bar >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS ma50,
           CASE WHEN bar >= 20 THEN avg(volume) OVER (w ROWS 19 PRECEDING) END AS avgvol20,
           CASE WHEN bar >= 20 THEN stddev_samp(close) OVER (w ROWS 19 PRECEDING) END AS std20,
           CASE WHEN count(ret1) OVER (w ROWS 19 PRECEDING) = 20
                THEN stddev_samp(ret1) OVER (w ROWS 19 PRECEDING) END AS vol20,
           CASE WHEN count(diff) OVER (w ROWS 13 PRECEDING) = 14
                THEN 100 - 100 / (1 + avg(CASE WHEN diff > 0 THEN diff ELSE 0 END) OVER (w ROWS 13 PRECEDING)
                                      / (avg(CASE WHEN diff < 0 THEN -diff ELSE 0 END) OVER (w ROWS 13 PRECEDING) + 1e-9))
           END AS rsi14,
           CASE WHEN count(tr) OVER (w ROWS 13 PRECEDING) = 14 THEN avg(tr) OVER (w ROWS 13 PRECEDING) END AS atr14,
           CASE WHEN bar >= 60 THEN close / max(close) OVER (w ROWS 251 PRECEDING) - 1 END AS dist_to_hh,
           CASE WHEN bar >= 20 THEN volume / (avg(volume) OVER (w ROWS 19 PRECEDING) + 1e-9) END AS vratio,
           avg(volume) OVER (w ROWS 19 PRECEDING) AS mean_vol_upto20
    FROM ranged
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
bar_features_flagged AS (
    SELECT *, CASE WHEN ma20 IS NULL OR ma50 IS NULL THEN NULL ELSE CAST(ma20 > ma50 AS INTEGER) END AS trend_up,
           lead(date) OVER (PARTITION BY ticker ORDER BY date) IS NULL AS is_last
    FROM bar_features
)
