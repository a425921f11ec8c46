WITH {{plan_files}},
day_rows AS (SELECT plan_date AS date, ticker, ml_prob AS prob FROM plain_plans),
kept_days AS (
    SELECT date FROM (SELECT DISTINCT date FROM day_rows) ORDER BY date DESC LIMIT 30 OFFSET 1
),
ranked AS (
    SELECT date, ticker, prob, row_number() OVER (PARTITION BY date ORDER BY prob DESC NULLS LAST, ticker) AS rank
    FROM day_rows WHERE date IN (SELECT date FROM kept_days)
)
SELECT date, ticker, prob, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
