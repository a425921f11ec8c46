WITH {{clean_panel}}
SELECT ticker, date, open, high, low, close, volume, adjusted_close, source_file, loaded_at FROM panel
