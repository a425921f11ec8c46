-- The daily gap scan with its default thresholds (requires clean_panel and latest_caps):
-- last two dates per ticker, close in [0.02, 10], |gap| >= 0.03, cap <= 2,000 M or unknown,
-- news in the 48 hours before midnight after the last panel date, top 25 by (score, gap).
gap_last_two AS (
    SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
           row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS back
    FROM panel
),
gap_rows AS (
    SELECT ticker, date, close, prev_close, (close - prev_close) / prev_close AS gap
    FROM gap_last_two WHERE back = 1 AND prev_close > 0
),
gap_as_of AS (SELECT timezone('UTC', CAST(max(date) + 1 AS TIMESTAMP)) AS t FROM panel),
gap_news AS (
    SELECT DISTINCT regexp_replace(regexp_replace(upper(trim(n.ticker)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') AS ticker
    FROM news_items n, gap_as_of a
    WHERE n.ts >= a.t - INTERVAL 48 HOUR AND n.ts <= a.t
),
gap_scored AS (
    SELECT g.ticker, g.date, g.close, g.prev_close, g.gap, c.market_cap_m,
           CASE WHEN nt.ticker IS NULL THEN 0 ELSE 1 END AS has_news
    FROM gap_rows g
    LEFT JOIN latest_caps c ON g.ticker = c.ticker
    LEFT JOIN gap_news nt ON g.ticker = nt.ticker
    WHERE g.close BETWEEN 0.02 AND 10 AND abs(g.gap) >= 0.03 AND (c.market_cap_m IS NULL OR c.market_cap_m <= 2000)
),
gap_top AS (
    SELECT ticker, date, close, prev_close, gap, market_cap_m, has_news,
           round_even(100 * gap * 10000, 0) / 10000 + 2 * has_news AS score
    FROM gap_scored
    ORDER BY score DESC, gap DESC, ticker
    LIMIT 25
)
