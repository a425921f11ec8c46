WITH {{clean_panel}},
sessions AS (
    SELECT date, lead(date) OVER (ORDER BY date) AS next_date FROM (SELECT DISTINCT date FROM panel)
)
SELECT p.ticker, p.date, s.next_date, n.close AS next_close, n.high AS next_high, n.low AS next_low
FROM panel p
JOIN sessions s ON s.date = p.date
LEFT JOIN panel n ON n.ticker = p.ticker AND n.date = s.next_date
