WITH closes AS (
    SELECT ticker, date, close FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY ticker, date
                   ORDER BY loaded_at DESC NULLS LAST, close DESC, high DESC NULLS LAST, low DESC NULLS LAST,
                            open DESC NULLS LAST, volume DESC NULLS LAST, adjusted_close DESC NULLS LAST,
                            source_file DESC) AS pick
        FROM (
            SELECT regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') AS ticker,
                   date, open, high, low, CASE WHEN isfinite(close) THEN close END AS close,
                   CASE WHEN isfinite(volume) THEN volume END AS volume, adjusted_close, source_file, loaded_at
            FROM price_bars
        ) AS v
        WHERE date IS NOT NULL AND ticker IS NOT NULL AND ticker <> '' AND close > 0
    ) WHERE pick = 1
),
last_two AS (
    SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
           row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS back
    FROM closes
)
SELECT ticker, date, close, prev_close, (close - prev_close) / prev_close AS gap
FROM last_two WHERE back = 1 AND prev_close > 0
