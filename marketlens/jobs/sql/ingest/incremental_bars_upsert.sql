WITH {{clean_panel}}
SELECT ticker, date, close, volume, loaded_at FROM panel
