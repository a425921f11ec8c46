WITH {{clean_panel}},
sessions AS (SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM panel)),
missing AS (
    SELECT t.ticker, s.date, s.number - row_number() OVER (PARTITION BY t.ticker ORDER BY s.date) AS run
    FROM (SELECT ticker, min(date) AS first, max(date) AS last FROM panel GROUP BY ticker) t
    JOIN sessions s ON s.date BETWEEN t.first AND t.last
    WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.ticker = t.ticker AND p.date = s.date)
),
gaps AS (SELECT ticker, min(date) AS from_date, max(date) AS to_date, count(*) AS sessions FROM missing GROUP BY ticker, run)
SELECT g.ticker, from_date, to_date, sessions,
       (SELECT arg_min(close, date) FROM panel p WHERE p.ticker = g.ticker AND p.date > to_date)
       / (SELECT arg_max(close, date) FROM panel p WHERE p.ticker = g.ticker AND p.date < from_date) - 1 AS move
FROM gaps g
