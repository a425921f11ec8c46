-- Articles of status-200 'news' payloads in both shapes: {articles: [...]} from one provider
-- and a bare list from the other, with the provider named.
payload_articles AS (
    SELECT symbol, unnest(json_extract(body, '$.articles[*]')) AS e
    FROM vendor_payloads
    WHERE endpoint = 'news' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
payload_list AS (
    SELECT symbol, unnest(json_extract(body, '$[*]')) AS e
    FROM vendor_payloads
    WHERE endpoint = 'news' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
payload_news AS (
    SELECT regexp_replace(symbol, '\.AU$', '') AS ticker, e ->> 'title' AS headline, e -> 'source' ->> 'name' AS source,
           'newsapi' AS provider, TRY_CAST(e ->> 'publishedAt' AS TIMESTAMPTZ) AS ts
    FROM payload_articles
    UNION ALL
    SELECT regexp_replace(symbol, '\.AU$', ''), e ->> 'title', e ->> 'source', 'eodhd', TRY_CAST(e ->> 'date' AS TIMESTAMPTZ)
    FROM payload_list
)
