WITH {{plan_files}},
sized AS (
    SELECT ticker, close, CASE WHEN close > 0 THEN CAST(greatest(1, floor(250.0 / close)) AS BIGINT) END AS qty
    FROM latest_plan
)
SELECT ticker, close, qty, qty * close AS capital FROM sized
