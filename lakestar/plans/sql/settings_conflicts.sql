-- Settings keys (case and trailing spaces folded) stored more than once.
SELECT lower(rtrim(key, ' ')) AS key_folded, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       count(DISTINCT key) AS spellings
FROM lake_settings GROUP BY 1 HAVING count(*) > 1
