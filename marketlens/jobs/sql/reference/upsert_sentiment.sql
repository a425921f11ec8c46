SELECT date, ticker, sentiment, model, scored_at FROM (
    SELECT date, regexp_replace(upper(trim(ticker)), '\.AX$', '') AS ticker,
           CASE WHEN isfinite(sentiment) THEN sentiment END AS sentiment, model, scored_at,
           row_number() OVER (PARTITION BY date, regexp_replace(upper(trim(ticker)), '\.AX$', '')
                              ORDER BY scored_at DESC, CASE WHEN isfinite(sentiment) THEN sentiment END DESC NULLS LAST,
                                       model DESC NULLS LAST) AS pick
    FROM daily_sentiment
) WHERE pick = 1
