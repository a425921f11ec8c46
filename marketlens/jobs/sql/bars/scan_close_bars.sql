SELECT DISTINCT upper(regexp_extract(source_file, '^(.*)\.csv$', 1)) AS ticker, date, close,
       CASE WHEN isfinite(volume) THEN volume END AS volume
FROM price_bars
WHERE strpos(source_file, '_ohlc') = 0 AND date IS NOT NULL AND isfinite(close) AND close > 0
