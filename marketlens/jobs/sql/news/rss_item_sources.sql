WITH hosts AS (
    SELECT seq, source, ts,
           nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)), '') AS host
    FROM news_items
    WHERE feed = 'rss' AND headline IS NOT NULL AND length(trim(headline)) > 0
)
SELECT seq, coalesce(host, source, 'rss') AS source, host AS domain, ts FROM hosts
