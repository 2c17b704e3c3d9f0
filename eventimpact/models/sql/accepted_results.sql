SELECT * FROM typed_results
WHERE season IS NOT NULL AND round IS NOT NULL AND race_date IS NOT NULL
    AND (unplaced OR position IS NOT NULL)
