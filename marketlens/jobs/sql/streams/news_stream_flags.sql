WITH rows_in AS (
    SELECT regexp_replace(upper(trim(ticker)), '\.AX$', '') AS ticker,
           timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour,
           trim(headline) AS headline
    FROM news_items WHERE ts IS NOT NULL AND ticker IS NOT NULL
)
SELECT ticker, hour, count(DISTINCT headline) AS n FROM rows_in WHERE length(ticker) > 0 GROUP BY ticker, hour
