-- Default as_of of news jobs: midnight UTC after the last UTC day with a timestamped headline.
news_as_of AS (
    SELECT timezone('UTC', CAST(CAST(timezone('UTC', max(ts)) AS DATE) + 1 AS TIMESTAMP)) AS t
    FROM news_items WHERE ts IS NOT NULL
)
