WITH closes AS (
    SELECT *, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close, lag(adjusted_close) OVER w AS prev_adjusted
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, close_id DESC) AS pick FROM (
            SELECT *, regexp_replace(regexp_replace(upper(trim(symbol)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker FROM adjusted_closes)
    ) WHERE pick = 1 AND isfinite(close) AND close > 0 AND isfinite(adjusted_close) AND adjusted_close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
actions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, kind, ex_date ORDER BY fetched_at DESC, action_id DESC) AS pick,
               TRY_CAST(split_part(ratio, '/', 1) AS DOUBLE) AS a, TRY_CAST(split_part(ratio, '/', 2) AS DOUBLE) AS b
        FROM (SELECT *, regexp_replace(regexp_replace(upper(trim(symbol)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker FROM corporate_actions)
    ) WHERE pick = 1
),
steps AS (
    SELECT c.ticker, c.date, (prev_adjusted / prev_close) / (adjusted_close / close) AS vendor_step,
           coalesce((SELECT product(CASE WHEN x.kind = 'split' AND a > 0 AND b > 0 THEN b / a
                                         WHEN x.kind = 'dividend' AND amount > 0 AND amount < c.prev_close THEN 1 - amount / c.prev_close END)
                     FROM actions x WHERE x.ticker = c.ticker AND x.ex_date > c.prev_date AND x.ex_date <= c.date), 1.0) AS list_step
    FROM closes c WHERE prev_date IS NOT NULL
)
SELECT ticker, date, vendor_step, list_step,
       CASE WHEN abs(vendor_step / list_step - 1) <= 0.001 THEN 'agrees' WHEN abs(list_step - 1) <= 0.001 THEN 'not in list'
            WHEN abs(vendor_step - 1) <= 0.001 THEN 'not applied' ELSE 'differs' END AS verdict
FROM steps WHERE abs(vendor_step - 1) > 0.001 OR abs(list_step - 1) > 0.001
