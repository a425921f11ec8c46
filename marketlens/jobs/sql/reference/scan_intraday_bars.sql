SELECT tick_id, regexp_replace(upper(trim(symbol)), '\.AU$', '') AS ticker, to_timestamp(ts) AS ts,
       price AS close, shares AS volume
FROM trade_ticks
WHERE price IS NOT NULL AND ts IS NOT NULL
