SELECT * FROM ticker_variation WHERE season = 2025 AND race_name = 'Warden''s Reach Grand Prix'
