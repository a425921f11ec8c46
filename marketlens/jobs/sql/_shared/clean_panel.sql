-- The clean daily panel: strict ticker, finite positive close, non-null volume,
-- one row per (ticker, date) with the latest load winning, ties by higher close, then
-- by the copy with more fields filled.
bars_valid AS (
    SELECT regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') AS ticker,
           date, open, high, low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(volume) THEN volume END AS volume,
           adjusted_close, source_file, loaded_at
    FROM price_bars
),
panel AS (
    SELECT ticker, date, open, high, low, close, volume, adjusted_close, source_file, loaded_at
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY ticker, date
                   ORDER BY loaded_at DESC NULLS LAST, close DESC, high DESC NULLS LAST, low DESC NULLS LAST,
                            open DESC NULLS LAST, volume DESC NULLS LAST, adjusted_close DESC NULLS LAST,
                            source_file DESC) AS pick
        FROM bars_valid
        WHERE date IS NOT NULL AND ticker IS NOT NULL AND ticker <> '' AND close > 0 AND volume IS NOT NULL
    ) AS ranked
    WHERE pick = 1
)
