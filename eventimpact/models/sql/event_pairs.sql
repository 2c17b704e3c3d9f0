SELECT DISTINCT constructor, race_date
FROM typed_results
WHERE origin = 'feed' AND constructor IS NOT NULL AND race_date IS NOT NULL
