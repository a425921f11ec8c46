WITH names AS (
    SELECT DISTINCT array_to_string(regexp_extract_all(upper(alias), '[A-Z0-9]+'), ' ') AS name,
           regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker
    FROM ticker_aliases
),
sized AS (SELECT *, len(string_split(name, ' ')) AS n FROM names WHERE name <> ''),
items AS (
    SELECT item_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS headline, coalesce(nullif(lower(regexp_extract(feed_url, '^\w+://([^/:?#]+)', 1)), ''), 'rss') AS source,
           coalesce(published, updated) AS ts, coalesce(link, '') AS url, list_concat([title, summary], coalesce(tags, [])) AS texts
    FROM feed_items
),
words AS (
    SELECT item_id, [upper(x) for x in regexp_extract_all(text, '[A-Za-z0-9]+')] AS w
    FROM (SELECT item_id, unnest(texts) AS text FROM items WHERE headline <> '' AND ts IS NOT NULL) WHERE text IS NOT NULL
),
runs AS (
    SELECT DISTINCT item_id, s.n, array_to_string(w[i:i + s.n - 1], ' ') AS phrase
    FROM words, (SELECT DISTINCT n FROM sized) s, unnest(range(1, len(w) - s.n + 2)) AS t(i)
),
hits AS (
    SELECT r.item_id, s.ticker, r.phrase = s.name AS is_exact
    FROM runs r JOIN sized s ON s.n = r.n AND (
        (r.phrase = s.name AND length(s.name) >= 3)
        OR (length(s.name) >= 6 AND levenshtein(r.phrase, s.name) = 1 AND r.phrase NOT IN (SELECT name FROM sized)))
    WHERE s.ticker <> ''
)
SELECT h.ticker, i.headline, i.source, i.ts, i.url, CASE WHEN bool_or(h.is_exact) THEN 'exact' ELSE 'misspelt' END AS match
FROM hits h JOIN items i ON i.item_id = h.item_id GROUP BY ALL
