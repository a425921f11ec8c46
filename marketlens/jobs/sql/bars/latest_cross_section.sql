WITH {{clean_panel}}
SELECT ticker, date, close, volume FROM panel WHERE date = (SELECT max(date) FROM panel)
