WITH bars AS (
    SELECT * FROM (
        SELECT regexp_replace(regexp_replace(upper(trim(symbol)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker, *,
               row_number() OVER (
                   PARTITION BY regexp_replace(regexp_replace(upper(trim(symbol)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g'), date
                   ORDER BY fetched_at DESC, bar_id DESC) AS pick
        FROM exchange_bars WHERE close > 0 AND NOT isnan(close)
    ) WHERE pick = 1 AND ticker <> ''
),
actions AS (
    SELECT * FROM (
        SELECT regexp_replace(regexp_replace(upper(trim(symbol)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker, *,
               row_number() OVER (
                   PARTITION BY regexp_replace(regexp_replace(upper(trim(symbol)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g'), kind, ex_date
                   ORDER BY fetched_at DESC, action_id DESC) AS pick
        FROM corporate_actions
    ) WHERE pick = 1
),
placed AS (
    SELECT a.*, (SELECT arg_max(b.close, b.date) FROM bars b WHERE b.ticker = a.ticker AND b.date < a.ex_date) AS c,
           TRY_CAST(split_part(ratio, '/', 1) AS DOUBLE) AS new_shares, TRY_CAST(split_part(ratio, '/', 2) AS DOUBLE) AS old_shares
    FROM actions a
    WHERE EXISTS (SELECT 1 FROM bars b WHERE b.ticker = a.ticker AND b.date >= a.ex_date)
),
applied AS (
    SELECT ticker, ex_date, old_shares / new_shares AS factor, new_shares / old_shares AS shares
    FROM placed WHERE kind = 'split' AND new_shares > 0 AND old_shares > 0 AND c IS NOT NULL
    UNION ALL
    SELECT ticker, ex_date, 1 - amount / c, 1.0 FROM placed WHERE kind = 'dividend' AND amount > 0 AND amount < c
),
factors AS (
    SELECT b.ticker, b.date, product(a.factor) AS factor, product(a.shares) AS shares
    FROM bars b JOIN applied a ON a.ticker = b.ticker AND a.ex_date > b.date
    GROUP BY b.ticker, b.date
)
SELECT b.ticker, b.date, b.close, coalesce(f.factor, 1.0) AS factor,
       b.open * coalesce(f.factor, 1.0) AS adj_open, b.high * coalesce(f.factor, 1.0) AS adj_high,
       b.low * coalesce(f.factor, 1.0) AS adj_low, b.close * coalesce(f.factor, 1.0) AS adj_close,
       b.volume * coalesce(f.shares, 1.0) AS adj_volume
FROM bars b LEFT JOIN factors f ON f.ticker = b.ticker AND f.date = b.date
