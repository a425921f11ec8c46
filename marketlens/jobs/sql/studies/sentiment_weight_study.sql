WITH {{clean_panel}}, {{sessions}}, {{stored_scores}},
moods AS (
    SELECT regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker, date, scored_at,
           CASE WHEN isfinite(sentiment) THEN sentiment END AS value
    FROM daily_sentiment
),
scored AS (
    SELECT s.date, s.ticker, s.prob, n.close / p.close - 1 AS ret,
           coalesce((SELECT CASE WHEN m.value IS NOT NULL THEN least(1, greatest(-1, m.value)) END FROM moods m
                     WHERE m.ticker = s.ticker AND m.date BETWEEN s.date - 3 AND s.date AND m.scored_at <= timezone('UTC', CAST(s.date + 1 AS TIMESTAMP))
                     ORDER BY m.date DESC, m.scored_at DESC, m.value DESC NULLS LAST LIMIT 1), 0) AS mood
    FROM stored_scores s JOIN panel p ON p.ticker = s.ticker AND p.date = s.date JOIN sessions c ON c.date = s.date
    LEFT JOIN panel n ON n.ticker = s.ticker AND n.date = c.next_date
    WHERE s.model = 'swing-a' AND c.next_date IS NOT NULL
),
weights AS (SELECT i / 20.0::DOUBLE AS weight FROM range(21) t(i)),
picks AS (
    SELECT weight, ret FROM (
        SELECT weight, ret, row_number() OVER (PARTITION BY weight, date
                   ORDER BY round_even(((1 - weight) * (prob - 0.5) / 0.5 + weight * mood) * 1e9, 0) DESC, prob DESC, ticker) AS rank
        FROM scored, weights
    ) WHERE rank <= 12
)
SELECT w.weight, count(ret) AS trades, avg(CAST(ret > 0 AS INTEGER)) AS win_rate, avg(ret) AS mean_ret
FROM weights w LEFT JOIN picks p ON p.weight = w.weight GROUP BY w.weight
