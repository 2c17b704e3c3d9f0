SELECT * FROM full_reload
