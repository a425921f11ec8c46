WITH {{plan_files}}
SELECT ticker, score, ml_prob FROM latest_plan
ORDER BY score DESC NULLS LAST, ml_prob DESC NULLS LAST, ticker
LIMIT 12
