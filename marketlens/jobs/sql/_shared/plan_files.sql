-- Plan rows with the date parsed from the file name, whether the file is enriched,
-- and the strict ticker; latest_plan is the plain file with the greatest date.
plans_dated AS (
    SELECT plan_file,
           regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') AS ticker,
           close, score, ml_prob, sentiment, buy_price, stop, target1, target2, qty, capital, tier,
           CAST(try_strptime(regexp_extract(plan_file, 'trade_plan_(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS plan_date,
           strpos(plan_file, '_enriched') > 0 AS enriched
    FROM trade_plans
),
plain_plans AS (
    SELECT * FROM plans_dated WHERE NOT enriched AND plan_date IS NOT NULL
),
latest_plan AS (
    SELECT * FROM plain_plans WHERE plan_date = (SELECT max(plan_date) FROM plain_plans)
)
