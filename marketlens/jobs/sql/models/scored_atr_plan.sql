WITH {{clean_panel}}, {{bar_features}}, {{stored_scores}}, {{strict_news}},
latest AS (
    SELECT ticker, max(date) AS date, arg_max(close, date) AS close, arg_max(atr14, date) AS atr14
    FROM bar_features_flagged
    WHERE ret1 IS NOT NULL AND ret5 IS NOT NULL AND ma20 IS NOT NULL AND vol20 IS NOT NULL AND atr14 IS NOT NULL
      AND ticker IN (SELECT ticker FROM panel GROUP BY ticker HAVING count(*) > 100)
    GROUP BY ticker
),
newest AS (
    SELECT ticker, headline, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, seq DESC) AS back FROM strict_news WHERE ts IS NOT NULL
),
pooled AS (SELECT ticker, count(*) AS articles, string_agg(lower(headline), chr(1)) AS text FROM newest WHERE back <= 5 GROUP BY ticker),
blended AS (
    SELECT l.*, s.prob, coalesce(least(1.0, len(list_filter(['up', 'gain', 'profit', 'bullish', 'growth', 'surge'], lambda w: contains(n.text, w))) / n.articles), 0.5) AS news_score,
           greatest(0.01, close - 2 * atr14) AS stop
    FROM latest l JOIN stored_scores s ON s.ticker = l.ticker AND s.date = l.date AND s.model = 'swing-a' LEFT JOIN pooled n ON n.ticker = l.ticker
),
rounded AS (
    SELECT *, round_even(prob, 3) AS ml_prob, round_even(0.7 * prob + 0.3 * news_score, 3) AS blended FROM blended
)
SELECT CAST(row_number() OVER (ORDER BY blended DESC, ml_prob DESC, ticker) AS INTEGER) AS rank, ticker, date, close, atr14, ml_prob, news_score, blended,
       stop, close + 3 * atr14 AS target,
       CAST(CASE WHEN atr14 <= 0 THEN 0 ELSE floor(round(1000 / greatest(0.01, close - stop), 6)) END AS BIGINT) AS size
FROM rounded
