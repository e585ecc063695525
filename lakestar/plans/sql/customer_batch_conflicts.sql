-- Folded names delivered more than once in a batch, with the number of distinct rows.
SELECT CAST(batch_no AS INTEGER) AS batch_no, lower(rtrim(CUSTOMERNAME, ' ')) AS name_folded, count(*) AS rows,
       count(DISTINCT (CUSTOMERNAME, PHONE, ADDRESSLINE1, ADDRESSLINE2, CITY, STATE, POSTALCODE, COUNTRY)) AS distinct_rows
FROM customer_rows WHERE CUSTOMERNAME IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
