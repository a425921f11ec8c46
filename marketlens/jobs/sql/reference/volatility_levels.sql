WITH {{clean_panel}},
std AS (
    SELECT ticker, date, close,
           CASE WHEN count(*) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS std20
    FROM panel
    WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
),
picks AS (SELECT * FROM std WHERE date = (SELECT max(date) FROM panel)),
filled AS (
    SELECT ticker, close, coalesce(std20, (SELECT median(std20) FROM picks)) AS s FROM picks
),
v AS (
    SELECT ticker, close, CASE WHEN s IS NULL THEN 1.0 ELSE 1.0 + greatest(s, 0.0) / (close + 1e-9) END AS v FROM filled
)
SELECT ticker, close, v,
       round_even(close * (1.0 - least(v * 0.04, 0.072)) * 10000, 0) / 10000 AS stop,
       round_even(close * (1.0 + least(v * 0.03, 0.048)) * 10000, 0) / 10000 AS target1,
       round_even(close * (1.0 + least(v * 0.06, 0.12)) * 10000, 0) / 10000 AS target2
FROM v
