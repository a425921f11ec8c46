WITH {{clean_panel}}, {{plan_files}}, {{next_session}}, {{labelled_plans}},
counts AS (SELECT count_if(y = 1) AS positives, count_if(y = 0) AS negatives FROM labelled),
pairs AS (
    SELECT sum(CASE WHEN a.prob > b.prob THEN 1.0 WHEN a.prob = b.prob THEN 0.5 ELSE 0.0 END) AS wins
    FROM labelled a, labelled b WHERE a.y = 1 AND b.y = 0
)
SELECT CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE CAST(wins AS DOUBLE) / (positives * negatives) END AS auc,
       positives, negatives
FROM counts, pairs
