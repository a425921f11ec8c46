-- Last stored probability per model, date and strict ticker; missing ones drop.
stored_scores AS (
    SELECT model, date, ticker, prob FROM (
        SELECT model, date, ticker, prob, row_number() OVER (PARTITION BY model, date, ticker ORDER BY scored_at DESC, score_id DESC) AS pick
        FROM (
            SELECT model, date, prob, scored_at, score_id,
                   regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker
            FROM model_scores
        )
    ) WHERE pick = 1 AND prob IS NOT NULL AND NOT isnan(prob)
)
