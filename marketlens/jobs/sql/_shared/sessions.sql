-- Every panel date with the ones before and after it (requires clean_panel).
sessions AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS prev_date, lead(date) OVER (ORDER BY date) AS next_date
    FROM (SELECT DISTINCT date FROM panel)
)
