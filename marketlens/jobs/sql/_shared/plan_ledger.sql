-- Plan trades priced at the next panel session's close (requires clean_panel, plan_files, next_session):
-- per (trade date, ticker) the latest plan file wins, an enriched file after its plain file.
ledger_versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY plan_date, ticker ORDER BY enriched DESC, plan_file DESC) AS pick
        FROM plans_dated WHERE plan_date IS NOT NULL
    ) WHERE pick = 1
),
ledger AS (
    SELECT v.plan_date AS trade_date, v.ticker, coalesce(v.buy_price, v.close) AS buy, v.qty, v.capital,
           CASE WHEN b.close IS NOT NULL THEN ns.next_date END AS exit_date,
           b.close AS exit_price,
           b.close / coalesce(v.buy_price, v.close) - 1 AS ret,
           (b.close / coalesce(v.buy_price, v.close) - 1) * v.capital AS pnl
    FROM ledger_versions v
    LEFT JOIN next_session ns ON ns.plan_date = v.plan_date
    LEFT JOIN panel b ON b.ticker = v.ticker AND b.date = ns.next_date
)
