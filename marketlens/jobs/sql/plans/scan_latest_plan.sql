WITH {{plan_files}}
SELECT plan_date, ticker, close, score, ml_prob FROM latest_plan
