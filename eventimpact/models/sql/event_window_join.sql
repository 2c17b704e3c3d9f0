SELECT * FROM possible_bars SEMI JOIN event_pairs USING (constructor, race_date)
