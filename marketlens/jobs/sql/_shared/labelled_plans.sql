-- One row per (plan date, ticker) of plain plans, highest ml_prob kept, labelled by the
-- next panel session's close (requires clean_panel, plan_files, next_session).
labelled AS (
    SELECT p.ml_prob AS prob, CAST(b.close > p.close AS INTEGER) AS y
    FROM (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY plan_date, ticker ORDER BY ml_prob DESC, close DESC) AS pick
            FROM plain_plans
        ) WHERE pick = 1
    ) AS p
    JOIN next_session ns ON ns.plan_date = p.plan_date
    JOIN panel b ON b.ticker = p.ticker AND b.date = ns.next_date
)
