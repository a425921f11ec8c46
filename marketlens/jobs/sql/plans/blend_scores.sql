SELECT plan_file, ticker,
       0.65 * (ml_prob - 0.5) / 0.5
       + 0.35 * coalesce(CASE WHEN sentiment IS NULL THEN NULL ELSE least(greatest(sentiment, -1.0), 1.0) END, 0.0) AS edge
FROM trade_plans
