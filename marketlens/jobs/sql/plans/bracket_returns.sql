WITH {{clean_panel}}, {{plan_files}}, {{next_session}},
picks AS (SELECT DISTINCT plan_date AS date, ticker, close FROM plain_plans),
with_next AS (
    SELECT p.date, p.ticker, p.close, b.close AS next_close, b.high AS next_high, b.low AS next_low
    FROM picks p
    LEFT JOIN next_session ns ON ns.plan_date = p.date
    LEFT JOIN panel b ON b.ticker = p.ticker AND b.date = ns.next_date
),
exits AS (
    SELECT date, ticker, close,
           CASE WHEN next_close IS NULL THEN NULL
                WHEN next_low IS NOT NULL AND next_low <= close * 0.98 THEN close * 0.98
                WHEN next_high IS NOT NULL AND next_high >= close * 1.06 THEN close * 1.06
                ELSE next_close END AS exit_price,
           CASE WHEN next_close IS NULL THEN NULL
                WHEN next_low IS NOT NULL AND next_low <= close * 0.98 THEN 'stop'
                WHEN next_high IS NOT NULL AND next_high >= close * 1.06 THEN 'target'
                ELSE 'close' END AS exit_kind
    FROM with_next
)
SELECT date, ticker, close, exit_price, exit_kind, exit_price / close - 1 AS ret,
       (exit_price / close - 1) * floor(300 / close) * close AS pnl
FROM exits
