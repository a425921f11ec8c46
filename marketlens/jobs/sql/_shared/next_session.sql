-- Each distinct plan date with the first clean-panel date after it (requires clean_panel and plan_files).
next_session AS (
    SELECT p.plan_date, min(d.date) AS next_date
    FROM (SELECT DISTINCT plan_date FROM plans_dated) AS p
    JOIN (SELECT DISTINCT date FROM panel) AS d ON d.date > p.plan_date
    GROUP BY p.plan_date
)
