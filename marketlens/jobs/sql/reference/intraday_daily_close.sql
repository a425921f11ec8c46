WITH ticks AS (
    SELECT DISTINCT tick_id, symbol, ts, price, shares FROM trade_ticks WHERE price > 0 AND ts IS NOT NULL
)
SELECT regexp_replace(upper(trim(symbol)), '\.AU$', '') AS ticker,
       CAST(timezone('UTC', to_timestamp(ts)) AS DATE) AS date,
       arg_max(price, (ts, tick_id)) AS close,
       CAST(sum(shares) AS BIGINT) AS volume,
       count(*) AS ticks
FROM ticks
GROUP BY 1, 2
