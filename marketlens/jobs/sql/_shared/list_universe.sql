-- Distinct strict tickers of the user-kept lists: blank lines and '#' comments skipped.
list_universe AS (
    SELECT DISTINCT ticker FROM (
        SELECT regexp_replace(regexp_replace(upper(trim(line)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') AS ticker
        FROM universe_lines
        WHERE line IS NOT NULL AND length(trim(line)) > 0 AND NOT starts_with(trim(line), '#')
    ) WHERE ticker <> ''
)
