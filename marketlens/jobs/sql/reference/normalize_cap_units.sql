WITH caps AS (
    SELECT ticker, CASE WHEN isfinite(market_cap_m) THEN market_cap_m END AS market_cap_m, fetched_at FROM market_caps
),
med AS (SELECT median(market_cap_m) AS m FROM caps)
SELECT ticker, CASE WHEN m > 1e6 THEN market_cap_m / 1e6 ELSE market_cap_m END AS market_cap_m, fetched_at
FROM caps, med
