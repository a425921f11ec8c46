WITH {{clean_panel}}
SELECT ticker, date,
       CASE WHEN date <= (SELECT max(date) FROM panel) - INTERVAL 35 DAY THEN 'train' ELSE 'test' END AS side
FROM panel
