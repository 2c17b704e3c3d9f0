SELECT * FROM possible_requests SEMI JOIN event_pairs USING (constructor, race_date)
