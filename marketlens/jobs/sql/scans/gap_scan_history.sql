WITH {{clean_panel}}, {{sessions}},
bars AS (
    SELECT p.ticker, p.date, p.close, lag(p.close) OVER (PARTITION BY p.ticker ORDER BY p.date) AS prev_close, s.next_date,
           timezone('UTC', CAST(p.date + 1 AS TIMESTAMP)) AS cut
    FROM panel p JOIN sessions s ON s.date = p.date
),
gaps AS (
    SELECT *, (close - prev_close) / prev_close AS gap FROM bars
    WHERE close BETWEEN 0.02 AND 10 AND abs((close - prev_close) / prev_close) >= 0.03
),
caps AS (
    SELECT regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker, fetched_at,
           CASE WHEN isfinite(market_cap_m) THEN market_cap_m END AS cap
    FROM market_caps
),
headlines AS (
    SELECT regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker, ts, fetched_at FROM news_items
),
known AS (
    SELECT g.*, (SELECT arg_max(struct_pack(cap := coalesce(c.cap, -1)), struct_pack(a := c.fetched_at, b := coalesce(c.cap, -1)))
                 FROM caps c WHERE c.ticker = g.ticker AND c.fetched_at <= g.cut).cap AS raw_cap,
           CAST(EXISTS (SELECT 1 FROM headlines n WHERE n.ticker = g.ticker AND n.ts BETWEEN g.cut - INTERVAL 48 HOUR AND g.cut AND n.fetched_at <= g.cut) AS INTEGER) AS has_news
    FROM gaps g
),
scored AS (
    SELECT *, CASE WHEN raw_cap >= 0 THEN raw_cap END AS market_cap_m, round_even(100 * gap * 10000, 0) / 10000 + 2 * has_news AS score FROM known
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY score DESC, gap DESC, ticker) AS rank FROM scored
    WHERE market_cap_m IS NULL OR market_cap_m <= 2000
)
SELECT r.date, r.rank, r.ticker, r.close, r.prev_close, r.gap, r.market_cap_m, r.has_news, r.score, n.close / r.close - 1 AS next_ret
FROM ranked r LEFT JOIN panel n ON n.ticker = r.ticker AND n.date = r.next_date
WHERE r.rank <= 25
