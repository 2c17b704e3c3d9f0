-- Appending to an empty store gives the same tables as replacing them.
SELECT * FROM sink_overwrite
