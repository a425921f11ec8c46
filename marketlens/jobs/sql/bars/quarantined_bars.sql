SELECT * FROM (
    SELECT *,
           CASE WHEN date IS NULL THEN 'null date'
                WHEN ticker IS NULL
                  OR regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') = ''
                     THEN 'null or empty ticker'
                WHEN close IS NULL OR NOT isfinite(close) THEN 'null or non-finite close'
                WHEN close <= 0 THEN 'non-positive close'
                WHEN volume IS NULL OR NOT isfinite(volume) THEN 'null volume' END AS reason
    FROM price_bars
) WHERE reason IS NOT NULL
