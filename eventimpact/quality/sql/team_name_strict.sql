SELECT origin, series, constructor, count(*) AS n_rows
FROM typed_results ANTI JOIN teams USING (constructor)
GROUP BY ALL
