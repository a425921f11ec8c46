WITH titled AS (
    SELECT seq, coalesce(ts, fetched_at) AS moment, regexp_replace(headline, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS title,
           regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker
    FROM news_items
),
keyed AS (SELECT *, lower(regexp_replace(title, '[ \t\r\n]+', ' ', 'g')) AS key FROM titled),
marked AS (
    SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY key ORDER BY moment, seq) > INTERVAL 24 HOUR THEN 1 ELSE 0 END AS opens
    FROM keyed WHERE key <> ''
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY moment, seq ROWS UNBOUNDED PRECEDING) AS story FROM marked)
SELECT min(seq) AS story_id, arg_min(title, seq) AS title, min(moment) AS ts_utc, max(moment) AS last_ts,
       coalesce(list_sort(list(DISTINCT ticker) FILTER (WHERE ticker <> '')), []) AS tickers, count(*) AS copies
FROM numbered GROUP BY key, story
