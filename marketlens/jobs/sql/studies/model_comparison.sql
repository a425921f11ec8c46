WITH {{clean_panel}}, {{sessions}}, {{stored_scores}},
picks AS (
    SELECT * FROM (
        SELECT s.model, s.date, s.ticker, p.close, row_number() OVER (PARTITION BY s.model, s.date ORDER BY s.prob DESC, s.ticker) AS rank
        FROM stored_scores s JOIN panel p ON p.ticker = s.ticker AND p.date = s.date
        WHERE s.date < (SELECT max(date) FROM panel)
    ) WHERE rank <= 10
),
returns AS (
    SELECT k.model, k.date, n.close / k.close - 1 AS ret
    FROM picks k JOIN sessions c ON c.date = k.date LEFT JOIN panel n ON n.ticker = k.ticker AND n.date = c.next_date
)
SELECT model, count(DISTINCT date) AS sessions, count(ret) AS trades, count(*) - count(ret) AS null_returns,
       avg(CAST(ret > 0 AS INTEGER)) AS win_rate, avg(ret) AS mean_ret
FROM returns GROUP BY model
