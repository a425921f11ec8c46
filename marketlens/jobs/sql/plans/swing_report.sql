WITH {{plan_files}}
SELECT ticker, round_even(ml_prob * 100.0 * 10, 0) / 10 AS prob_pct, coalesce(buy_price, close) AS entry,
       target1 AS tp, stop AS sl, 'bullish' AS label, 'long' AS side, 'model' AS source,
       'no recent headline' AS headline
FROM latest_plan
